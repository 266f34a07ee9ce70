"""Find personal data: fixed patterns, and a character tagger that learns from them and finds further forms."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.exchange import schema_of
from pricewave.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
#: A span of text: kind, first character, end.
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every kind holds one of these, so text without them has no personal data of these kinds.
_SIGN = re.compile(r"[0-9@]+")

#: Characters of a window, of the step to the next, and around each digit or @ that are looked at.
WIDTH, STEP, AROUND = 64, 32, 24
#: Windows that the tagger learns from, at most.
TRAINING_WINDOWS = 6000
#: Fewest digits of a span that only the tagger finds.
FEWEST_DIGITS = 9


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in plain form, by start and then in the order of ``KINDS``."""
    if not _SIGN.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, fewest, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if fewest <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def window_starts(text: str) -> list[int]:
    """Where overlapping windows begin that cover all that is near a digit or an @."""
    starts: list[int] = []
    for m in _SIGN.finditer(text):
        first = max(0, m.start() - AROUND)
        if starts and first <= starts[-1] + STEP:
            first = starts[-1] + STEP
        starts += range(first, m.end() + AROUND - STEP, STEP)
    return starts


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """Tags of a window's characters: 0 for none, and for each kind one for the first and one for the others."""
    tags = np.zeros(WIDTH, np.int64)
    for kind, a, b in spans:
        a, b = a - start, b - start
        if 0 <= a and b <= WIDTH and not tags[a:b].any():
            tags[a:b] = 2 * KINDS.index(kind) + 2
            tags[a] -= 1
    return tags


def _allowed() -> np.ndarray:
    allowed = np.ones((2 * len(KINDS) + 1,) * 2, bool)
    for inner in range(2, len(allowed), 2):
        allowed[:, inner] = False
        allowed[[inner - 1, inner], inner] = True
    return allowed


def training_windows(text: str) -> Iterator[tuple[str, bytes]]:
    """Windows with the tags of the pattern spans; phone numbers appear without their country code as well."""
    spans = pattern_spans(text)
    for start in window_starts(text):
        if not any(a < start < b or a < start + WIDTH < b for _, a, b in spans):
            yield text[start : start + WIDTH], _tags(spans, start).tobytes()
    for kind, a, b in spans:
        code = re.match(r"\+[0-9]+ ", text[a:b]) if kind == "phone" else None
        if code:
            start = max(0, a - AROUND)
            local = text[start:a] + text[a + code.end() : start + WIDTH + code.end()]
            yield local, _tags([(kind, a, b - code.end())], start).tobytes()


def train_tagger(docs: DataFrame, id: str, text: str, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """Fit a tagger to at most so many windows, chosen by a hash; none if there is nothing to learn from."""
    fields = pa.schema([("id", pa.int64()), ("window", pa.string()), ("tags", pa.binary())])
    # Thinned by hash first, so that tasks send the driver few more windows than it keeps.
    share = min(1.0, 40 * windows / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64(id, F.lit(1)), F.lit(1_000_000)) < F.lit(int(1_000_000 * share))
    rows = docs.where(drawn).where(F.col(text).rlike("[0-9@]")).select(F.xxhash64(id).alias("id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *w) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for w in training_windows(t)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), fields)], schema=fields)

    sample = rows.mapInArrow(cut, schema_of(fields)).orderBy(F.xxhash64("id", "window"), "window").limit(windows).collect()
    if not any(any(row["tags"]) for row in sample):
        return None
    tagger = Tagger(_allowed())
    tagger.fit(np.stack([encode(row["window"], WIDTH) for row in sample]), np.stack([np.frombuffer(row["tags"], np.int64) for row in sample]))
    return tagger


def learned_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text. Where windows overlap, each character has the tag of the one with most text around it."""
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    tags: dict[int, dict[int, int]] = {}
    for at in range(0, len(places), 512):
        part = places[at : at + 512]
        for (i, start), found in zip(part, tagger.tag(np.stack([encode(texts[i][s : s + WIDTH], WIDTH) for i, s in part])), strict=True):
            own, margin = tags.setdefault(i, {}), (WIDTH - STEP) // 2
            for k in range(WIDTH):
                if k >= margin or start + k not in own:
                    own[start + k] = int(found[k])
    return [_joined(tags.get(i, {}), len(text)) for i, text in enumerate(texts)]


def _joined(tags: dict[int, int], length: int) -> list[Span]:
    spans: list[Span] = []
    for place in sorted(tags):
        tag = tags[place]
        if not tag or place >= length:
            continue
        kind = KINDS[(tag - 1) // 2]
        if tag % 2 == 0 and spans and spans[-1][0] == kind and spans[-1][2] == place:
            spans[-1] = (kind, spans[-1][1], place + 1)
        else:
            spans.append((kind, place, place + 1))
    return spans


def _plausible(text: str, span: Span) -> bool:
    """Whether a learned span is whole: enough digits or an @, and not cut out of a longer word."""
    kind, a, b = span
    if (a and text[a - 1].isalnum() and text[a].isalnum()) or (b < len(text) and text[b].isalnum()):
        return False
    return "@" in text[a + 1 : b - 1] if kind == "email" else kind != "ip" and sum(c.isdigit() for c in text[a:b]) >= FEWEST_DIGITS and not any(c.isalpha() for c in text[a:b])


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", training: int = TRAINING_WINDOWS) -> DataFrame:
    """One row per document: ``id``, counts of each kind, ``base_sha256`` and ``spans`` (``kind:start:end``, by start).

    Emails, IP addresses, card and phone numbers are found by patterns. A tagger
    of characters learns from these spans in up to ``training`` windows of text
    and adds spans of other forms that overlap none of them, such as phone
    numbers without a country code. Counts and checksum cover the patterns alone.
    The tagger looks at overlapping windows around every digit and @, without
    which no kind can be written, so whole texts are covered.

    A missing or empty text has no spans, repeated rows get equal results, and an
    empty table gives no rows. Nothing is shuffled but the training windows.
    """
    tagger = train_tagger(docs, id, text, training)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    counts = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = learned_spans(tagger, texts) if tagger else [[]] * len(texts)
            spans = []
            for t, known, new in zip(texts, base, more, strict=True):
                added = [s for s in new if not any(s[1] < b and a < s[2] for _, a, b in known) and _plausible(t, s)]
                spans.append(written(sorted([*known, *added], key=lambda s: (s[1], KINDS.index(s[0])))))
            columns = [batch.column(0), *(pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in KINDS)]
            columns += [pa.array([hashlib.sha256(written(b).encode()).hexdigest() for b in base]), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *counts, "base_sha256", "spans"])

    return rows.mapInArrow(find, f"id {dict(rows.dtypes)['id']}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")
