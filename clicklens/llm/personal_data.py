"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual forms. Loose generators propose further spans,
which can overlap: anything built like an address around an at sign, four short numbers between
spaced or bracketed dots as IP addresses, and runs of digit groups as card and as phone numbers. Boosted trees judge a proposal by its format and the words before it, and
those above a calibrated threshold are added where they meet no strict span.

No labels are needed. The strict finds of a bounded sample, for which kinds that are rare in it are
looked up in all documents, are the right answers, also rewritten in ways
that the patterns miss; the same finds with a wrong check digit or part, and all other
proposals, are the wrong ones.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.boosting import Tree, fit, probability
from clicklens.llm.tables import held_out, map_batches, training_sample

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    # A match can only begin where a run of digits does, which keeps long runs cheap.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_AT = re.compile(r"\s?(?:@|[(\[]at[)\]])\s?", re.IGNORECASE)
_LOOSE_DOMAIN = re.compile(r"[\w-]+(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]+)+", re.IGNORECASE)
_DIGITS = re.compile(r"[+(]{0,2}[0-9](?:[\x20().\-/]{0,3}[0-9]){6,22}")
# A space on one side of the dot only is left out: "1. 2. 3. 4" counts items.
_DOT = r"(?:\.|\s\.\s|\s?[(\[]\s?(?:\.|dot)\s?[)\]]\s?)"
_FOUR_PARTS = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE)
_CUES = {
    "email": re.compile(r"mail|contact|write", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|pay", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.IGNORECASE),
}

Span = tuple[str, int, int]


class Covered:
    """The parts of a text that spans cover, in order."""

    def __init__(self, spans: Iterable[Span] = ()) -> None:
        self.begins: list[int] = []
        self.ends: list[int] = []
        for _, begin, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and begin < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.begins.append(begin)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        at = bisect_left(self.begins, span[2])
        return at > 0 and self.ends[at - 1] > span[1]

    def add(self, span: Span) -> None:
        """Adds a span that meets none so far."""
        at = bisect_left(self.begins, span[1])
        self.begins.insert(at, span[1])
        self.ends.insert(at, span[2])


def luhn(digits: str) -> bool:
    """True if the last digit is the right check digit."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict patterns, by kind, then by place. A match of the
    pattern that is no valid number is dropped."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            spans.append(("email", begin, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in _NUMBERS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def proposals(text: str) -> list[Span]:
    """Everything that might be personal data, digits as card and as phone number."""
    spans = []
    for at in _AT.finditer(text):
        domain = _LOOSE_DOMAIN.match(text, at.end())
        begin = at.start()
        while begin > 0 and text[begin - 1] in _LOCAL:
            begin -= 1
        if domain and begin < at.start():
            spans.append(("email", begin, domain.end()))
    spans += [("ip", *m.span()) for m in _FOUR_PARTS.finditer(text)]
    for m in _DIGITS.finditer(text):
        spans += [(kind, *m.span()) for kind in ("card", "phone")]
    return spans


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    kind, begin, end = span
    found = text[begin:end]
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    before = text[max(0, begin - 24) : begin]
    return [
        len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes), len(found),
        *(found.count(c) for c in " .-(/@"), len(re.split(r"[.\s]", found)[-1]),
        luhn(digits), all(s <= 3 and int(g) <= 255 for s, g in zip(sizes, groups)),
        before[-1:].isalnum() or before[-1:] in ("=", '"', "_", "."), text[end : end + 1].isalnum() or text[end : end + 1] == "/",
        bool(_CUES[kind].search(before)),
    ]


def rewritten(kind: str, found: str) -> tuple[list[str], list[str]]:
    """Other ways to write a strict find, and look-alikes that are not personal data."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        return [found.replace("@", " (at) "), found.replace("@", " @ "), found.replace("@", "[at]").replace(".", "[dot]")], []
    if kind == "ip":
        dots, wrong = (" . ", "[.]", "(.)", "[dot]", " (dot) "), [str(int(p) % 256 + 256) for p in found.split(".")]
        return [found, *(found.replace(".", d) for d in dots)], [d.join(wrong) for d in (".", *dots)]
    if kind == "card":
        fours = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return ["  ".join(fours), ".".join(fours), "/".join(fours)], [wrong, " ".join(wrong[k : k + 4] for k in range(0, len(wrong), 4))]
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}"], [digits, f"{last}-{area[:2]}-{first[:2]}"]


@dataclass(frozen=True)
class SpanModel:
    trees: dict[str, list[Tree]]
    thresholds: dict[str, float]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The strict spans, and all: with the added ones, in the same order."""
        base = strict_spans(text)
        strict = Covered(base)
        new = [s for s in proposals(text) if s[0] in self.trees and not strict.meets(s)]
        if not new:
            return base, base
        scored = []
        for kind in self.trees:
            own = [s for s in new if s[0] == kind]
            if own:
                chance = probability(self.trees[kind], np.array([features(text, s) for s in own], float))
                scored += [(-c, s) for c, s in zip(chance, own) if c >= self.thresholds[kind]]
        added, taken = [], Covered()
        for _, s in sorted(scored):
            if not taken.meets(s):
                added.append(s)
                taken.add(s)
        return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def train(texts: list[str], precision: float = 0.99) -> SpanModel:
    """Fits trees for each kind that the texts hold at least ten times. Every third text is kept aside to
    find the lowest threshold from which on `precision` of the proposals are right, at least 0.9."""
    rows: dict[str, list[tuple[list[float], int, bool]]] = {k: [] for k in KINDS}
    for number, text in enumerate(texts):
        strict = strict_spans(text)
        found = {kind: Covered(s for s in strict if s[0] == kind) for kind in KINDS}
        for span in proposals(text):
            right = found[span[0]].meets(span)
            rows[span[0]].append((features(text, span), right, number % 3 == 0))
        for kind, begin, end in strict:
            for right, forms in zip((1, 0), rewritten(kind, text[begin:end])):
                for form in forms:
                    changed = text[max(0, begin - 24) : begin] + form + text[end : end + 24]
                    for span in proposals(changed):
                        if span[1] < min(begin, 24) + len(form) and min(begin, 24) < span[2]:
                            rows[span[0]].append((features(changed, span), int(right and span[0] == kind), number % 3 == 0))
    trees, thresholds = {}, {}
    for kind, found in rows.items():
        if sum(r[1] for r in found) < 10:
            continue
        x, y, aside = (np.array(c) for c in zip(*found))
        trees[kind] = fit(x[~aside].astype(float), y[~aside].astype(float))
        chance = probability(trees[kind], x[aside].astype(float))
        order = np.argsort(-chance)
        share = np.cumsum(y[aside][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(share >= precision)
        thresholds[kind] = max(0.9, float(chance[order[enough[-1]]])) if len(enough) else 1.1
    return SpanModel(trees, thresholds)


def holding(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """(doc_id, label) for each of `kinds` of which a document has a strict find."""

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(d, k) for d, t in zip(batch.column(0).to_pylist(), batch.column(1)) for k in {s[0] for s in strict_spans(t.as_py())} if k in kinds]
        ids, labels = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string())], ["doc_id", "label"])

    known = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    return map_batches(known.select(F.col("doc_id").cast("long"), "text"), one_batch, "doc_id long, label string")


def learn(docs: DataFrame, rows: int = 6000, each: int = 50) -> SpanModel:
    """A model from at most about `rows` documents that are not held out. Kinds that fewer
    than `each` of them hold are looked up in all documents, and about `each` that hold one are added."""
    texts = training_sample(docs, docs.select("doc_id", F.lit(1).alias("label")), rows)[0]
    held = [{s[0] for s in strict_spans(t)} for t in texts]
    rare = [k for k in KINDS if sum(k in own for own in held) < each]
    if rare:
        seen = set(texts)
        # One kind at a time, since a sample takes each document for one label only.
        where = materialize(holding(docs, rare))
        for kind in rare:
            more = training_sample(docs, where.where(F.col("label") == kind), each)[0]
            texts += [t for t in dict.fromkeys(more) if t not in seen]
            seen.update(more)
    return train(texts)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{b}:{e}" for k, b, e in spans)


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """For every row of docs (doc_id, text; null text: empty) the number of strict spans of each
    kind, base_sha256 (the hash of their list) and spans, the list of all spans as
    kind:start:end, counted in code points. Other columns are not read."""
    counts = [f"n_{k}" for k in KINDS]

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [model.spans(t.as_py() or "") for t in batch.column(1)]
        numbers = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
        digests = pa.array([hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found], pa.string())
        every = pa.array([listed(spans) for _, spans in found], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), *numbers, digests, every], ["doc_id", *counts, "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), one_batch, schema)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of
    overlapping spans, the first one's kind stands for all."""
    parts, at = [], 0
    for kind, begin, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if begin >= at:
            parts += [text[at:begin], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """docs with all found spans replaced in `text`; every row stays, with all its columns, and
    n_chars, if there is one, follows the text."""
    where = docs.columns.index("text")

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t and redact(t, model.spans(t)[1]) for t in batch.column(where).to_pylist()]
        columns = batch.columns
        columns[where] = pa.array(texts, batch.schema.field(where).type)
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    done = docs.mapInArrow(lambda batches: map(one_batch, batches), docs.schema)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
