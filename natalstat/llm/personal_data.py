"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in the usual way. A character tagger, trained here on labelled spans,
finds other spellings, such as a card number with dots or a phone number without its plus. It reads
overlapping windows around every digit and at sign; each character takes the tag of the window in
whose middle it stands, so what one window cuts off another shows whole. A span that the tagger adds
must hold a valid number or address and may not touch one that a pattern found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, AROUND = 48, 12
TRAINING_ROWS, TRAINING_STEPS = 4000, 260

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPACED_DOMAIN = re.compile(r"@ {0,2}[\w-]+(?:\.[\w-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit holds."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        return len(parts := re.findall("[0-9]+", text)) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15 if kind == "phone" else "@" in text and "." in text


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in usual spelling, by kind and place."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            out.append(("email", start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return out


def character_classes(text: str) -> np.ndarray:
    """Digits, letters and each mark that such data use have a class of their own."""
    table = np.full(128, 15)
    table[48:58], table[65:91], table[97:123] = 1, 2, 3
    for k, c in enumerate("@.-+() _%\n", 4):
        table[ord(c)] = k
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, table[np.minimum(points, 127)], 14)


def training_rows(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Invented windows with labelled spans, in usual and in other spellings, among numbers of other use."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdehilmnorstu"), rng.integers(2, 9)))

    def card() -> str:
        body = number(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return pick(["", " ", "-", ".", "  "]).join(body[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        gap = pick([" ", "-", "."])
        return pick([f"+{number(2)}{gap}{number(3)}{gap}{number(6)}", f"({number(3)}) {number(3)}-{number(4)}", f"00{number(2)} {number(3)} {number(6)}", f"+1 ({number(3)}) {number(3)}-{number(4)}"])

    make = {
        "email": lambda: f"{word()}{pick(['', '.', '_'])}{word()}{pick(['@', '@', ' @ '])}{word()}.{pick(['com', 'org', 'net'])}",
        "ip": lambda: pick([".", ".", " . "]).join(str(v) for v in rng.integers(0, 256, 4)),
        "card": card,
        "phone": phone,
    }
    other = [
        lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"v{number(1)}.{number(1)}.{number(2)}", lambda: number(rng.integers(1, 8)),
        lambda: f"{number(3)},{number(3)}.{number(2)}", lambda: "".join(rng.choice(list("0123456789abcdef"), 20)), lambda: f"{number(2)}:{number(2)}", lambda: number(12), lambda: f"@{word()}",
    ]
    x, y = np.empty((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, tags = " ".join(word() for _ in range(8))[-int(rng.integers(1, 30)) :] + " ", []
        tags = [0] * len(text)
        while len(text) < WINDOW:
            kind = int(rng.integers(0, 8))
            part = make[KINDS[kind]]() if kind < 4 else pick(other)() if kind < 6 else word()
            end = pick([" ", " ", ". ", ", "])
            text, tags = text + part + end, tags + [kind + 1 if kind < 4 else 0] * len(part) + [0] * len(end)
        x[row], y[row] = character_classes(text)[:WINDOW], tags[:WINDOW]
    return x, y


@cache
def trained_tagger() -> Tagger:
    """The tagger as trained on :func:`training_rows`; the same on every run."""
    return Tagger(16, 1 + len(KINDS)).fit(*training_rows(TRAINING_ROWS), TRAINING_STEPS)


def _areas(text: str) -> list[list[int]]:
    """What the tagger reads: some characters on both sides of every sign, on to the ends of the words they lie in."""
    areas: list[list[int]] = []
    for m in _SIGN.finditer(text):
        at = m.start()
        if areas and at + AROUND < areas[-1][1]:
            continue
        least = areas[-1][1] if areas else 0
        start = max(least, at - AROUND)
        while start > least and not text[start - 1].isspace():
            start -= 1
        end = _SPACE.search(text, at + AROUND + 1)
        end = end.start() if end else len(text)
        if areas and start == least:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    return areas


def _addresses(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The whole e-mail addresses whose at sign, alone or between spaces, a span holds."""
    out = []
    at = text.find("@", start, end)
    while at >= 0:
        name = at
        while name and at - name < 2 and text[name - 1] == " ":
            name -= 1
        first = name
        while first and (text[first - 1].isalnum() or text[first - 1] in "._%+-"):
            first -= 1
        if first < name and (m := _SPACED_DOMAIN.match(text, at)):
            out.append((first, m.end()))
        at = text.find("@", at + 1, end)
    return out


def tagger_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans by the tagger alone, for texts in any number."""
    windows, places, areas = [], [], []
    for number, text in enumerate(texts):
        classes = None
        for start, end in _areas(text):
            classes = character_classes(text) if classes is None else classes
            areas.append((number, start, end, len(windows)))
            for at in range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2):
                row = classes[at : min(end, at + WINDOW)]
                windows.append(np.pad(row, (0, WINDOW - len(row)), constant_values=10))
                places.append(at)
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not windows:
        return out
    tags = np.concatenate([tagger.tag(np.stack(windows[k : k + 4096])) for k in range(0, len(windows), 4096)])
    for k, (number, start, end, first) in enumerate(areas):
        after = areas[k + 1][3] if k + 1 < len(areas) else len(windows)
        own = np.zeros(end - start + WINDOW, np.int64)
        for w in range(first, after):  # the first quarter of a later window is better seen by the one before
            skip = 0 if w == first else WINDOW // 4
            own[places[w] - start + skip : places[w] - start + WINDOW] = tags[w][skip:]
        own = own[: end - start]
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        for a, b in zip(edges, edges[1:], strict=False):
            if own[a]:
                text = texts[number][start + a : start + b]
                a, b = a + len(text) - len(text.lstrip()), b - (len(text) - len(text.rstrip()))
                kind = KINDS[own[a] - 1]
                whole = _addresses(texts[number], start + a, start + b) if kind == "email" else []
                out[number] += [(kind, *span) for span in whole or [(start + a, start + b)]]
    return out


def _whole(text: str, start: int, end: int) -> bool:
    """Whether the span begins and ends where words do, so that it is no part of a longer number."""
    return not (start and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum())


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data for every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of spans that patterns found (``n_email, n_ip, n_card, n_phone``),
    ``base_sha256`` of these spans and ``spans``, which adds the tagger's. A span is written as
    ``kind:start:end`` in characters, the end excluded, in order of kind and place. Null and empty
    texts have none.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    order = {k: n for n, k in enumerate(KINDS)}
    written = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (order[s[0]], s[1])))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shipped.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t if t and _SIGN.search(t) else "" for t in part.column("text").to_pylist()]
                rows = []
                for text, more in zip(texts, tagger_spans(texts, tagger), strict=True):
                    base = pattern_spans(text) if text else []
                    added = [
                        (k, a, b) for k, a, b in more
                        if k and valid(k, text[a:b]) and _whole(text, a, b) and not any(a < d and c < b for _, c, d in base)
                    ]
                    counts = [sum(k == kind for k, *_ in base) for kind in KINDS]
                    rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + added)))
                types = [pa.int64()] * 4 + [pa.string()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, schema)
