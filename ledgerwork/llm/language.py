"""Language identification by cross-parsing against labelled reference text.

For every language a suffix automaton of its reference text is built. A text
is parsed greedily into the longest pieces that occur in a reference, and the
language that needs the fewest phrases, normalised by the reference's length,
wins. The automaton is laid out as one transition table in which a missing
transition leads to where the next phrase starts, marked by the lowest bit,
so that many stretches of text are parsed side by side with array operations.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import slices

UNDETERMINED = "und"
_WIDTH = 64  # symbols of the transition tables: end, unknown letter, gap, and letters
_DIGITS = 16  # where the letters are more than the symbols, so many symbols spell the rarer ones
_END, _UNKNOWN, _GAP = 0, 1, 2
_STRETCH = 512
_OFFSETS = 8  # every text is parsed from so many starting points, to part close languages


def reference_excerpts(
    labelled: DataFrame, excerpts: int = 64, length: int = 400, text: str = "text", label: str = "lang"
) -> dict[str, tuple[str, ...]]:
    """A bounded sample of each label's texts: up to ``excerpts`` stretches of ``length`` characters.

    A text's hash chooses its slot and where its stretch starts, and the least hash
    takes the slot, so that copies of one text fill one slot only.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("h")
    )
    start = F.expr(f"cast(1 + pmod(shiftright(h, 16), greatest(char_length(text) - {length}, 1)) as int)")
    slots = rows.select(
        "label", "h", F.pmod("h", F.lit(excerpts)).alias("slot"), F.substring("text", start, F.lit(length)).alias("s")
    )
    found = slots.groupBy("label", "slot").agg(F.min_by("s", "h").alias("s")).orderBy("label", "slot")
    sample: dict[str, tuple[str, ...]] = {}
    for row in found.collect():  # at most `excerpts` rows a language
        sample[row["label"]] = (*sample.get(row["label"], ()), row["s"])
    return sample


def _automaton(symbols: np.ndarray) -> np.ndarray:
    """Transition table of the suffix automaton: ``table[state + symbol]`` is the next state, plus 1 after a break."""
    step: list[dict[int, int]] = [{}]
    link, size, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({})
        size.append(size[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if size[q] == size[p] + 1:
                link[new] = q
            else:
                clone = len(step)
                step.append(step[q].copy())
                size.append(size[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    root = np.zeros(_WIDTH, "int32")
    for c, to in step[0].items():
        root[c] = to * _WIDTH
    table = np.tile(root + 1, (len(step), 1))
    for state, arrows in enumerate(step):
        for c, to in arrows.items():
            table[state, c] = to * _WIDTH
    table[:, _END] = 0
    return table.ravel()


class _Model:
    def __init__(self, sample: tuple[tuple[str, tuple[str, ...]], ...]):
        letters = Counter(c for _, texts in sample for t in texts for c in t.lower() if c.isalpha())
        alpha = np.array([chr(i).isalpha() for i in range(0x110000)])
        self.codes = np.where(alpha, _UNKNOWN, _GAP).astype("int32")
        common = sorted(letters, key=lambda c: (-letters[c], c))
        single = _WIDTH - 3 if len(common) <= _WIDTH - 3 else _WIDTH - 3 - _DIGITS
        for code, c in enumerate(common[:single], 3):
            self.codes[ord(c)] = code
        rare = common[single:]
        for code, c in enumerate(rare, _WIDTH):
            self.codes[ord(c)] = code
        places = 1
        while _DIGITS**places < len(rare):
            places += 1
        powers = _DIGITS ** np.arange(places)
        self.spelt = (np.arange(len(rare))[:, None] // powers % _DIGITS + _WIDTH - _DIGITS).astype("int32")
        self.names = [name for name, _ in sample]
        references = [np.concatenate([x for t in texts for x in (self.symbols(t), [_END])]) for _, texts in sample]
        self.tables = [_automaton(x) for x in references]
        self.weights = np.array([math.log2(len(x) + 1) for x in references])

    def symbols(self, text: str) -> np.ndarray:
        """Letters as codes, in lower case, rare ones as several; everything between two letters is one gap."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
        if not len(codes):
            return codes
        gap = codes == _GAP
        codes = codes[~(gap & np.concatenate([[True], gap[:-1]]))]
        rare = codes >= _WIDTH
        if not rare.any():
            return codes
        places = self.spelt.shape[1]
        sizes = np.where(rare, places, 1)
        starts = np.cumsum(sizes) - sizes
        out = np.repeat(codes, sizes)
        out[starts[rare][:, None] + np.arange(places)] = self.spelt[codes[rare] - _WIDTH]
        return out

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases each text needs in each language, parsed in stretches of equal length."""
        owners = [i for i in range(len(texts)) for _ in range(_OFFSETS)]
        texts = [x[k:] for x in texts for k in range(_OFFSETS)]
        counts = [-(-len(x) // _STRETCH) for x in texts]
        owner = np.repeat(np.array(owners, int), counts)
        lanes = np.zeros((len(owner), _STRETCH), "int32")
        at = 0
        for x, n in zip(texts, counts, strict=True):
            lanes[at : at + n].reshape(-1)[: len(x)] = x
            at += n
        steps = np.ascontiguousarray(lanes.T)
        out = np.zeros((max(owners, default=-1) + 1, len(self.tables)))
        for k, table in enumerate(self.tables):
            state, breaks = np.zeros(len(owner), "int32"), np.ones(len(owner), "int32")
            for codes in steps:
                to = table.take(state + codes)
                breaks += to & 1
                state = to & -_WIDTH
            out[:, k] = np.bincount(owner, breaks, len(out))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        symbols = [self.symbols(t or "") for t in texts]
        empty = np.array([not (x != _GAP).any() for x in symbols], bool)
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = self.phrases(symbols) * self.weights
        best = cost.argmin(axis=1)
        share = np.where(cost > 0, 1 / np.maximum(cost, 1e-9), 0) ** 2
        score = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-300)
        names = [UNDETERMINED if none else self.names[k] for none, k in zip(empty, best, strict=True)]
        return names, np.where(empty, 0.0, score)


@lru_cache(maxsize=2)
def _model(sample: tuple[tuple[str, tuple[str, ...]], ...]) -> _Model:
    return _Model(sample)


def identify(
    docs: DataFrame, sample: dict[str, tuple[str, ...]], keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Predict the language of every whole text: the columns ``keep``, ``lang_pred`` and ``score``.

    ``sample`` holds the reference texts by language (``reference_excerpts``).
    A null text, or one without a letter, gives ``und`` with score 0, and so
    does every text when the sample is empty. Ties go to the first language
    name. ``score`` (0 to 1) is the winner's share of the languages' squared
    inverse phrase rates. Rows repeat as given; other columns are dropped.
    """
    model = tuple(sorted(sample.items()))
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, score = _model(model).predict(batch.columns[-1].to_pylist())
            columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    return rows.mapInArrow(run, schema)
