"""Reference definitions of job outputs in DuckDB SQL. Tests compare each job to its definition.

Each definition lives in the `sql/` directory next to its job and reads the input tables by name. A
first line such as `-- uses: a, b` makes other definitions available to it as tables.
"""

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"

_SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for package in ("hoopcast.plans", "hoopcast.streaming")
    for path in (files(package) / "sql").iterdir()
}

DEFINITION_NAMES = sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return the definition as a single SQL statement, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(USES_DIRECTIVE):
        return sql
    dependencies = (
        name.strip() for name in first_line.removeprefix(USES_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        f"{name} AS (\n{load_sql_definition(name)})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
