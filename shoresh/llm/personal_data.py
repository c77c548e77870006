"""Find e-mail addresses, IP addresses, payment cards and phone numbers in whole texts.

Fixed patterns find the regular forms. A character tagger (:mod:`span_tagger`) learns from
those matches, and from altered copies of them that the patterns miss, and adds what it finds
between them. All these kinds hold a digit or an ``@``, so only the surroundings of such
characters are tagged, in overlapping windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.span_tagger import SpanTagger, character_codes
from shoresh.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Windows that the tagger learns from: those that come first by hash, half of them with matches.
EXAMPLES = 1200
#: Characters in a window, and from one window to the next.
WINDOW, STEP = 64, 32
#: Windows tagged at once.
TAGGED = 2048

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(start, end, kind number) of every regular match, by start and then kind."""
    found: list[Span] = []
    last = at = 0
    # Every match ends its local part at an @, so the search goes from one @ to the next.
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            found.append((start, domain.end(), 0))
            last = at = domain.end()
        else:
            at += 1
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((m.start(), m.end(), 1))
    for pattern, kind, least, most in ((CARD, 2, 14, 19), (PHONE, 3, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an @, each such character in two of them."""
    steps = {m.start() // STEP for m in TRIGGER.finditer(text)}
    return [s * STEP for s in sorted(steps | {s - 1 for s in steps if s})]


def cut(text: str, start: int) -> np.ndarray:
    """Character codes of one window, padded with 0."""
    codes = character_codes(text[start:start + WINDOW])
    return np.pad(codes, (0, WINDOW - len(codes)))


def altered(draw: random.Random, text: str, span: Span) -> tuple[str, Span]:
    """Write a card or phone number in a way that the patterns miss; leave other kinds as they are."""
    start, end, kind = span
    value = text[start:end]
    if kind == 2:
        digits = re.sub("[^0-9]", "", value)
        value = draw.choice([".", "/", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    elif kind == 3:
        value = value.lstrip("+0123456789 ") if draw.random() < 0.5 and "(" in value else value[1:]
    return text[:start] + value + text[end:], (start, start + len(value), kind)


def fit_tagger(docs: DataFrame, examples: int = EXAMPLES) -> SpanTagger | None:
    """Learn from the base matches in ``docs``; None if there are none.

    The ``examples`` windows whose texts come first by hash are used, whatever the table's size:
    half of them around a match, half around other digits.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"].dropna():
                if TRIGGER.search(text):
                    spans = base_spans(text)
                    for s, e, kind in spans:
                        start = max(0, s - 20)
                        if e - start <= WINDOW - 4:
                            out.append((text[start:start + WINDOW], s - start, e - start, kind))
                    for start in window_starts(text):
                        if not any(s < start + WINDOW and e > start for s, e, _ in spans):
                            out.append((text[start:start + WINDOW], 0, 0, -1))
            yield pd.DataFrame(out, columns=["text", "start", "end", "kind"])

    found = docs.select("text").mapInPandas(windows, "text string, start int, end int, kind int")
    rows = [r for test in ("kind >= 0", "kind < 0") for r in found.where(test).distinct().orderBy(
        F.xxhash64("text", "start", "end"), "text", "start", "kind").limit(examples // 2).collect()]
    if not rows or rows[0]["kind"] < 0:
        return None
    draw = random.Random(5)
    codes, tags = [], []
    for text, start, end, kind in rows:
        spans = [(start, end, kind)] if kind >= 0 else []
        if spans and draw.random() < 0.3:
            text, span = altered(draw, text, spans[0])
            spans = [span]
        # Other matches near the first one are labelled too.
        spans += [s for s in base_spans(text) if not any(s[0] < e and s[1] > b for b, e, _ in spans)]
        tag = np.zeros(WINDOW, np.int64)
        for s, e, k in spans:
            tag[s:e] = 2 * k + 2
            tag[s:s + 1] = 2 * k + 1
        codes.append(cut(text, 0))
        tags.append(tag)
    return SpanTagger(2 * len(KINDS) + 1).fit(np.stack(codes), np.stack(tags))


def tagged_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text.

    Where windows overlap, each character takes the tag of the window in which it lies deeper,
    and spans are read from the joined tags.
    """
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    found: list[list[Span]] = [[] for _ in texts]
    joined: dict[int, dict[int, int]] = {}
    for first in range(0, len(places), TAGGED):
        mine = places[first:first + TAGGED]
        tags = tagger.tag(np.stack([cut(texts[i], start) for i, start in mine]))
        for (i, start), row in zip(mine, tags):
            text_tags = joined.setdefault(i, {})
            quarter = STEP // 2
            for k in np.flatnonzero(row).tolist():
                if quarter <= k < WINDOW - quarter or start == 0 and k < quarter or start + k not in text_tags:
                    text_tags[start + k] = int(row[k])
            for k in np.flatnonzero(row[quarter:WINDOW - quarter] == 0).tolist():
                text_tags[start + quarter + k] = 0
    for i, text_tags in joined.items():
        at, kind, begin = -2, -1, 0
        for place in [*sorted(p for p, tag in text_tags.items() if tag), None]:
            tag = text_tags[place] if place is not None else 0
            if place is None or place != at + 1 or (tag - 1) // 2 != kind or tag % 2:
                if kind >= 0:
                    found[i].append((begin, at + 1, kind))
                begin, kind = place, (tag - 1) // 2
            at = place
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span can be of its kind: enough digits, or an @ inside."""
    value = text[span[0]:span[1]]
    digits = len(re.findall("[0-9]", value))
    return ["@" in value.strip("@"), digits >= 4 and value.count(".") == 3, 13 <= digits <= 19, 7 <= digits <= 15][span[2]]


def all_spans(tagger: SpanTagger | None, texts: list[str]) -> list[list[dict]]:
    """Base matches and, between them, what the tagger adds."""
    out = []
    with_trigger = [t if TRIGGER.search(t) else "" for t in texts]
    added = tagged_spans(tagger, with_trigger) if tagger else [[] for _ in texts]
    for text, more in zip(with_trigger, added):
        base = base_spans(text)
        # Both lists are in order, so one pass finds the tagged spans that touch no base match.
        covered = np.zeros(len(text) + 1, bool) if more else None
        for s, e, _ in base if more else []:
            covered[s:e] = True
        extra = [s for s in more if not covered[s[0]:s[1]].any() and plausible(text, s)]
        spans = [(s, True) for s in base] + [(s, False) for s in extra]
        out.append([{"kind": KINDS[k], "start": s, "end": e, "base": b}
                    for (s, e, k), b in sorted(spans, key=lambda x: (x[0][0], x[0][2]))])
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and spans.

    A span has its kind, start and end in code points (end exclusive), and whether a fixed
    pattern found it. Null and empty texts have none; repeated rows are searched each; other
    columns are ignored.
    """
    tagger = fit_tagger(docs)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(all_spans(tagger, texts.fillna("").tolist()), texts.index, object)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), find("text").alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; null texts stay null."""
    tagger = fit_tagger(docs)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, all_spans(tagger, texts.fillna("").tolist())):
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pd.Series(out, texts.index, object)

    return docs.withColumn("text", redact("text"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: matches by kind, a digest of them, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
