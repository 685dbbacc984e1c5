"""Parse a message into its unquoted text and the passages it quotes with `>`."""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

QUOTE_MARKS = re.compile(r" {0,3}>(?:[ \t]?>)*")
CODE_FENCE = re.compile(r" {0,3}(```|~~~)")
ATTRIBUTION = re.compile(r".{0,200}\b(wrote|writes|said):\s*")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
WORD = re.compile(r"\w+")


class Passage(NamedTuple):
    """A sentence or line, identified by the hash of its words. `depth` is 0 for unquoted text."""

    depth: int
    digest: int
    chars: int


def split_message(text: str) -> tuple[str, list[Passage]]:
    """Return the text without quotes or attribution lines, and all distinct passages of the input.

    Passage hashes ignore case, punctuation and whitespace. Sentences are hashed so that re-wrapped
    quotes still match, and lines so that text without sentence punctuation does too. A `>` inside a
    fenced code block is not treated as a quote marker.
    """
    runs = groupby(_iter_lines_with_depth(text), lambda line: line[0])
    unquoted_blocks, passages = [], set()
    for depth, lines in ((depth, [line for _, line in run]) for depth, run in runs):
        if depth == 0:
            unquoted_blocks.append(lines)
        elif unquoted_blocks:
            unquoted_blocks[-1] = _strip_attribution(unquoted_blocks[-1])
        for segment in {
            *lines,
            *SENTENCE_END.split(" ".join(_strip_attribution(lines))),
        }:
            if normalized := " ".join(WORD.findall(segment.casefold())):
                passages.add(
                    Passage(
                        depth,
                        xxhash.xxh3_64_intdigest(normalized) >> 1,
                        len(normalized),
                    )
                )

    if len(unquoted_blocks) == 1 and len(unquoted_blocks[0]) == text.count("\n") + 1:
        return text, sorted(passages)
    paragraphs = ("\n".join(lines).strip("\r\n") for lines in unquoted_blocks)
    return "\n\n".join(filter(str.strip, paragraphs)), sorted(passages)


def _iter_lines_with_depth(text: str) -> Iterator[tuple[int, str]]:
    in_code_block = False
    for line in text.split("\n"):
        quote_match = None if in_code_block else QUOTE_MARKS.match(line)
        in_code_block ^= bool(CODE_FENCE.match(line))
        yield (
            (quote_match[0].count(">"), line[quote_match.end() :])
            if quote_match
            else (0, line)
        )


def _strip_attribution(lines: list[str]) -> list[str]:
    last_nonblank = max(
        (i for i, line in enumerate(lines) if line.strip()), default=None
    )
    return (
        lines[:last_nonblank]
        if last_nonblank is not None and ATTRIBUTION.fullmatch(lines[last_nonblank])
        else lines
    )
