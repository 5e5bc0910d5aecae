"""Secrets in texts: fixed patterns, and strings that their surroundings cannot explain.

Besides the assignment, access-key and hexadecimal patterns, long mixed
strings that follow a sensitive word are candidates. A zstandard compressor
primed with common identifiers measures how many bytes a candidate adds to
its surrounding text, other copies of it left out. Identifiers add little;
random key material cannot be compressed and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A long run of key characters, and what stands before it: a sensitive word on the same line.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{14,}={0,2}")
_SENSITIVE = re.compile(
    r"(?:auth|bearer|cred|private|session|signature|salt|pwd|password|passwd|secret|token|api_?key|[_-]key|key[\x20\"':=])"
    r"[^\n]{0,24}\Z",
    re.IGNORECASE | re.ASCII,
)
# Words and identifiers that occur in configuration and code of every kind.
IDENTIFIERS = (
    "authorization authentication authenticate certificate configuration credentials connection database default "
    "description directory environment exception function generator identifier implementation import initialize "
    "instance interface language localhost message metadata namespace number object operation parameter password "
    "permission private_key public_key access_key secret_key api_key session_id session_token refresh_token "
    "user_name username user_id client_id client_secret property protected reference registration repository request "
    "response return security service signature source static string subscription template timestamp transaction "
    "undefined validation value variable version 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


class _Novelty:
    """Bytes that a string adds to its surroundings, per character."""

    def __init__(self, identifiers: str):
        primer = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False)

    def __call__(self, text: str, start: int, end: int, around: int) -> float:
        # Copies are blanked before the surroundings are cut, so that no part of one stays at the edge.
        core = text[start:end].strip("+/_=-") or text[start:end]
        size, blank = end - start, " " * len(core)
        before = text[max(0, start - around - size) : start].replace(core, blank)[-around:]
        after = text[end : end + around + size].replace(core, blank)[:around]
        context = (before + after).encode("utf-8", "replace")
        value = text[start:end].encode("utf-8", "replace")
        added = len(self.compressor.compress(context + value)) - len(self.compressor.compress(context))
        return added / len(value)


def _spans(text: str, novelty: _Novelty, threshold: float, around: int) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, in order of start, then kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((s, e) for s, _, e in spans)
    for m in _LONG.finditer(text):
        start, end = m.span()
        mixed = end - start >= 16 and any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
        if not mixed or not _SENSITIVE.search(text, max(0, start - 40), start):
            continue
        if not any(s < end and start < e for s, e in known):
            if novelty(text, start, end, around) >= threshold:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(
    docs: DataFrame,
    threshold: float = 0.7,
    around: int = 256,
    identifiers: str = IDENTIFIERS,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The secrets of every whole text: ``id, secrets array<struct<kind, start, end>>``.

    Kinds: ``assign`` (a value of six or more characters given to a sensitive
    name), ``access`` (an access key id), ``hex`` (24 or more hexadecimal
    digits) and ``novel`` (a mixed string of 16 or more characters after a
    sensitive word that adds at least ``threshold`` bytes a character to the
    ``around`` characters on either side). Offsets are code points, ends
    exclusive, in order of start, then kind. A null or empty text has none.
    Rows repeat as given; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _Novelty(identifiers)
        for batch in slices(batches):
            found = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in _spans(t or "", novelty, threshold, around)]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    kind = docs.schema[id].dataType.simpleString()
    return (
        docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
        .mapInArrow(run, f"id {kind}, secrets array<struct<kind: string, start: int, end: int>>")
        .withColumnRenamed("id", id)
    )


def redact(docs: DataFrame, mark: str = "[secret]", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark``; nothing else changes."""
    novel = {k: options[k] for k in ("threshold", "around", "identifiers") if k in options}
    settings = {"threshold": 0.7, "around": 256, "identifiers": IDENTIFIERS} | novel
    place = docs.columns.index(text)

    def clean(value: str | None, novelty: _Novelty) -> str | None:
        out, at = [], 0
        for start, _, end in _spans(value or "", novelty, settings["threshold"], settings["around"]):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _Novelty(settings["identifiers"])
        for batch in slices(batches):
            cleaned = pa.array([clean(t, novelty) for t in batch.column(place).to_pylist()], batch.column(place).type)
            columns = [cleaned if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
