"""Personal data by weak supervision.

Patterns propose spans. Three labelers (the strict form of each kind, lists of
known values, words nearby) vote on each span or abstain. Expectation
maximisation over the counts of vote combinations estimates how reliable the
labelers are; its beliefs train a classifier on the shape of a span, which then
decides on the spans that the base patterns alone don't settle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: The first four kinds are always kept; the others need the classifier's consent.
KINDS = ("email", "ip", "card", "phone", "account", "name")
BASE_KINDS = 4
SPAN = "array<struct<kind:int,start:int,end:int,votes:int,shape:int>>"
SHAPES, VOTES, LABELERS = 32, 27, 3
ABSTAIN, NO, YES = 0, 1, 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number is only tried from its first digit, so long digit runs cost one pass.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
_NAME = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Señor|Señora)\.? ([A-ZÀ-Þ][a-zß-ÿ]+(?: [A-ZÀ-Þ][a-zß-ÿ]+)?)")

#: Known values and words nearby, in the order of KINDS.
_KNOWN = (
    ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk", "eu"),
    ("10.", "127.", "172.16.", "192.168."),
    ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    ("+1", "+33", "+34", "+44", "+49"),
    ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL"),
    ("Anna", "Carlos", "David", "Hans", "James", "Jean", "John", "Maria", "Marie", "Mary", "Peter", "Sophie", "Thomas"),
)
_NEARBY = tuple(re.compile(words, re.IGNORECASE) for words in (
    r"mail|contact|write|@", r"\bip\b|address|host|server|login", r"card|visa|credit|pay", r"tel|phone|call|fax|mobile",
    r"iban|account|bank|konto|compte|cuenta", r"dear|name|signed|contact|regards"))
_AGAINST = re.compile(r"version|release|isbn|section|chapter|order no|invoice", re.IGNORECASE)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def propose(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all proposed spans, by kind and then start."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() > 15 and 16 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    spans += [(4, *m.span()) for m in _ACCOUNT.finditer(text)]
    spans += [(5, *m.span(1)) for m in _NAME.finditer(text)]
    return spans


def _form(kind: int, value: str) -> int:
    """The strict form of a kind."""
    if kind == 0:
        return YES if re.fullmatch(r"[A-Za-z0-9][\w.%+-]*@.*\.[A-Za-z]{2,10}", value) else NO
    if kind == 1:
        return NO if re.search(r"(^|\.)0[0-9]|\.0$|^0", value) else YES
    if kind == 2:
        return YES if re.fullmatch(r"[0-9]{16,19}|[0-9]{4}([ -][0-9]{4}){3}", value) else NO
    if kind == 3:
        return YES if 10 <= len(_digits(value)) <= 13 else NO
    if kind == 4:
        code = value.replace(" ", "")
        return YES if int("".join(str(int(sign, 36)) for sign in code[4:] + code[:4])) % 97 == 1 else NO
    return YES if " " in value else ABSTAIN


def judge(text: str, kind: int, start: int, end: int) -> tuple[int, int]:
    """The labelers' votes as one number in base 3, and the shape of the span and its borders."""
    value, before = text[start:end], text[max(0, start - 40):start]
    known = value.endswith(_KNOWN[0]) if kind == 0 else value.startswith(_KNOWN[kind])
    near = NO if _AGAINST.search(before) else YES if _NEARBY[kind].search(before) else ABSTAIN
    votes = _form(kind, value) + 3 * (YES if known else ABSTAIN) + 9 * near
    apart = start == 0 or not text[start - 1].isalnum()
    closed = end == len(text) or not text[end].isalnum()
    mostly_digits = 2 * len(_digits(value)) > end - start
    return votes, min((end - start) // 8, 3) + 4 * apart + 8 * closed + 16 * mostly_digits


def proposed_spans(text: Column) -> Column:
    """All proposed spans of a text, in code points, with votes and shape; null counts as empty."""
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("kind", "start", "end", "votes", "shape")]))
        for batch in texts:
            rows = []
            for value in batch:
                own = value.as_py() or ""
                rows.append([dict(zip(("kind", "start", "end", "votes", "shape"), (*span, *judge(own, *span))))
                             for span in propose(own)])
            yield pa.array(rows, kind)
    return arrow_udf(spans, SPAN)(text)


def label_beliefs(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that spans of a kind with a combination of votes are personal data.

    Alternates between these beliefs and the labelers' reliability: how often
    each says yes on true and on false spans. A labeler that abstains says
    nothing. Pseudo-counts keep every estimate off 0 and 1.
    """
    said = np.stack([votes // 3 ** place % 3 for place in range(LABELERS)], axis=1)
    belief = np.clip(0.5 + 0.2 * ((said == YES).sum(axis=1) - (said == NO).sum(axis=1)), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.zeros(len(counts))
        for kind in np.unique(kinds):
            own = kinds == kind
            share = (counts[own] @ belief[own] + 1) / (counts[own].sum() + 2)
            odds[own] = np.log(share / (1 - share))
        for place in range(LABELERS):
            for truth, sign, prior in ((belief, 1, (4, 1)), (1 - belief, -1, (1, 4))):
                yes = counts @ (truth * (said[:, place] == YES)) + prior[0]
                no = counts @ (truth * (said[:, place] == NO)) + prior[1]
                odds += sign * np.where(said[:, place] == YES, np.log(yes / (yes + no)),
                                        np.where(said[:, place] == NO, np.log(no / (yes + no)), 0))
        belief = 1 / (1 + np.exp(-np.clip(odds, -20, 20)))
    return belief


def _one_hot(kinds: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.hstack((np.eye(len(KINDS))[kinds], np.eye(4)[shapes % 4], (shapes[:, None] >> np.array([2, 3, 4])) & 1))


class SpanClassifier:
    """Scores of every kind and shape of span, from a logistic regression on the labelers' beliefs."""

    def __init__(self, scores: np.ndarray):
        self.scores = scores

    @classmethod
    def train(cls, found: DataFrame, spans: str = "spans") -> SpanClassifier:
        """``found`` has a column of proposed spans. All spans of the corpus count.

        Only their numbers per kind, votes and shape reach the driver: a few
        thousand rows at most. Without any spans, every score is 0.5.
        """
        # Plain explode() would first filter on the column, and so find the spans twice.
        counted = found.select(F.explode_outer(spans).alias("span")).groupBy("span.kind", "span.votes", "span.shape") \
            .count().where("kind is not null").toPandas()
        kinds, shapes = np.divmod(np.arange(len(KINDS) * SHAPES), SHAPES)
        weights = np.zeros(len(KINDS) + 7)
        if len(counted):
            counted = counted.sort_values(["kind", "votes", "shape"])
            own, votes, count = (counted[name].to_numpy() for name in ("kind", "votes", "count"))
            belief = label_beliefs(own, votes, count.astype(float))
            rows, share = _one_hot(own, counted["shape"].to_numpy()), count / count.sum()
            for _ in range(2000):
                guess = 1 / (1 + np.exp(-rows @ weights))
                weights -= 2.0 * (rows.T @ (share * (guess - belief)) + 1e-4 * weights)
        return cls(1 / (1 + np.exp(-_one_hot(kinds, shapes) @ weights)))

    def accepted(self, spans: Column) -> Column:
        """The spans of the base kinds, and those others that score 0.5 or more."""
        scores = F.array(*[F.lit(float(score)) for score in self.scores])
        return F.filter(spans, lambda span: (span["kind"] < BASE_KINDS)
                        | (F.get(scores, span["kind"] * SHAPES + span["shape"]) >= 0.5))


def span_list(spans: Column) -> Column:
    """kind:start:end of spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span (kind, start, end) replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += text[done:start], f"[{KINDS[kind]}]"
        done = max(done, end)
    return "".join(parts) + text[done:]


def redacted(text: Column, model: SpanClassifier) -> Column:
    """The text with its personal data masked. Finding and masking are one step, so a task needs one Python worker."""
    scores = model.scores

    def is_personal(text: str, span: tuple[int, int, int]) -> bool:
        return span[0] < BASE_KINDS or scores[span[0] * SHAPES + judge(text, *span)[1]] >= 0.5

    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for value in batch:
                own = value.as_py()
                spans = [span for span in propose(own or "") if is_personal(own, span)]
                out.append(mask(own, spans) if spans else own)
            yield pa.array(out, pa.string())
    return arrow_udf(redact, "string")(text)


def redact_documents(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``length`` (if there) brought up to date.

    The text is scanned twice: once for what the labelers say about the whole
    corpus, once to mask.
    """
    model = SpanClassifier.train(docs.select(proposed_spans(F.col(f"`{text}`")).alias("spans")))
    masked = docs.withColumn(text, redacted(F.col(f"`{text}`"), model))
    if length in docs.columns:
        kind = docs.schema[length].dataType
        masked = masked.withColumn(length, F.when(F.col(f"`{text}`").isNull(), F.col(length))
                                   .otherwise(F.length(f"`{text}`")).cast(kind))
    return masked
