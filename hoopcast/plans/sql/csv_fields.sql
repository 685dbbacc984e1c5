-- Each data line once, with the texts of its fields; null if its quotes are broken.
WITH lines AS (
    SELECT DISTINCT *, regexp_replace(line, '\r$', '') || ',' AS terminated
    FROM csv_lines
    WHERE line_no <> 1
),
pieces AS (
    SELECT *, regexp_extract_all(terminated, '(?: *"(?:[^"]|"")*" *| *(?:[^ ",][^,]*)?),') AS pieces
    FROM lines
),
bare AS (
    SELECT *, [trim(piece[:-2], ' ') FOR piece IN pieces] AS bare FROM pieces
),
unquoted AS (
    SELECT *, [if(f LIKE '"%', trim(replace(f[2:-2], '""', '"'), ' '), f) FOR f IN bare] AS texts
    FROM bare
)
SELECT line_id, file_name, received_at,
    CASE WHEN array_to_string(pieces, '') = terminated
        THEN [if(t IN ('', 'NA', 'nan'), NULL, t) FOR t IN texts] END AS f,
    [if(regexp_full_match(t, '[0-9]+'), t, NULL) FOR t IN texts] AS digits
FROM unquoted
