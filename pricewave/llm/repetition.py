"""Quality rules on repetition: characters inside repeated word runs and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricewave.llm.words import covered, groups, inside, longer, mix, split_words, sums, texts_of, word_hashes

#: Largest share of a text's word characters inside repeated runs of so many words.
MAX_RUN_SHARE = dict.fromkeys(range(5, 11), 0.20)
#: Largest share of a text's line characters in lines that occurred before.
MAX_LINE_SHARE = 0.30
MIN_WORDS = 10
#: Largest percentage of words inside repeated five-word runs.
MAX_REPEAT_PERCENT = 20

SYMBOLS = b"#*$%&|<>"

FIGURES = T.StructType(
    [
        T.StructField("n_words", T.LongType(), False),
        T.StructField("word_chars", T.LongType(), False),
        T.StructField("n_symbols", T.LongType(), False),
        T.StructField("n_dup_lines", T.LongType(), False),
        T.StructField("n_repeat_words", T.LongType(), False),
        T.StructField("dup_line_share", T.DoubleType(), False),
        T.StructField("dup_run_shares", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("base_failed", T.BooleanType(), False),
        T.StructField("kept", T.BooleanType(), False),
    ]
)


def with_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add the struct column ``into`` (see ``FIGURES``) with each text's repetition and verdict.

    A text fails the base rule with under ``MIN_WORDS`` words or too many words
    in repeated five-word runs. It is kept if it passes that and no run length
    and no repeated lines cover more characters than allowed.

    A missing or empty text has no words, so it is not kept. Repeated rows get
    equal figures, an empty table stays empty, and all other columns pass
    unchanged; a column already named ``into`` is replaced. Rows never leave
    their task: nothing is shuffled.
    """
    rest = docs.drop(into)
    schema = T.StructType([*rest.schema.fields, T.StructField(into, FIGURES, False)])
    at = rest.columns.index(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_figures(part) for _, part in groups(texts_of(batch.column(at)))]
            if parts:
                figures = {name: [v for part in parts for v in part[name]] for name in FIGURES.names}
                column = pa.StructArray.from_arrays([pa.array(figures[f.name], _arrow(f)) for f in FIGURES], fields=[pa.field(f.name, _arrow(f), False) for f in FIGURES])
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, into])

    return rest.mapInArrow(measure, schema)


def _arrow(field: T.StructField) -> pa.DataType:
    kinds = {T.LongType(): pa.int64(), T.DoubleType(): pa.float64(), T.BooleanType(): pa.bool_()}
    return kinds.get(field.dataType) or pa.list_(pa.field("element", pa.float64(), False))


def text_figures(texts: list[bytes]) -> dict[str, list]:
    """The ``FIGURES`` of each text, computed for all texts together."""
    words = split_words(texts)
    count = len(words.starts)
    data = np.frombuffer(words.data, np.uint8)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    chars = points[words.ends] - points[words.starts]
    n_words, word_chars = np.diff(words.first), sums(chars, words.first)
    hashes = word_hashes(words)
    owner = mix(np.repeat(np.arange(len(texts), dtype=np.uint64), n_words) + np.uint64(1))
    grams, shares, repeat_words = hashes, [], None
    for size in range(2, max(MAX_RUN_SHARE) + 1):
        grams = longer(grams, hashes, size)
        if size in MAX_RUN_SHARE:
            inner = covered(_repeated(grams, owner, inside(words.first, size, len(grams))), size, count)
            if size == 5:
                repeat_words = sums(inner, words.first)
            shares.append(sums(chars * inner, words.first) / np.maximum(word_chars, 1))
    lines = np.array([_repeated_lines(text) for text in texts]).reshape(-1, 3)
    line_share = lines[:, 1] / np.maximum(lines[:, 2], 1)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    runs = np.stack(shares, axis=1)
    kept = ~base_failed & (line_share <= MAX_LINE_SHARE) & (runs <= list(MAX_RUN_SHARE.values())).all(axis=1)
    symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    columns = (n_words, word_chars, symbols, lines[:, 0], repeat_words, line_share, runs, base_failed, kept)
    return {name: np.asarray(column).tolist() for name, column in zip(FIGURES.names, columns, strict=True)}


def _repeated(grams: np.ndarray, owner: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which word runs occur twice or more in their text."""
    keys = mix(grams ^ owner[: len(grams)])
    ordered = np.sort(keys[valid])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(grams), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return (twice[at] == keys) & valid


def _repeated_lines(text: bytes) -> tuple[int, int, int]:
    """Lines with a word that equal an earlier one: how many, their bytes, and the bytes of all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, different = sum(map(len, lines)), set(lines)
    return len(lines) - len(different), size - sum(map(len, different)), size
