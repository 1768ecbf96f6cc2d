"""Find personal data in texts: exact patterns, and further spans from weakly supervised labelers.

Patterns with exact rules (e-mail and IP addresses, payment cards, phone numbers) always count.  Looser
candidates are judged by labelers that vote yes, no or nothing: shape, gazetteer, context and checksum.
Expectation-maximisation over all documents' votes estimates how reliable each labeler is, and its
estimates train the span classifier that decides on the candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

KINDS = ("email", "ip", "card", "phone")
# A candidate without an exact pattern is taken from this probability on.
SURE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Candidates: spelled-out mail addresses, and numbers in groups as phones and cards are written.
_SPELLED = re.compile(r"(?<![\w.])[A-Za-z0-9._-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}")
_GROUPED = re.compile(r"(?<![\w+.,/-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,6}){1,4}(?![\w/-]|[.,][0-9])")
_PHONE_SHAPE = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")
_CARD_SHAPE = re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{13,19}")
# Common last labels of mail domains; first digits of payment card issuers.
_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Words before a span that speak for each kind, and words that speak for another sort of number.
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|correo|courriel|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|téléphone|teléfono", re.I),
}
_OTHER = re.compile(r"isbn|issn|order|invoice|version|serial|article|page|\bno\.|#\s*$", re.I)


def luhn(digits: str) -> bool:
    """Whether a number passes the payment-card checksum."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that follow the exact rules, by kind and then start; positions in characters."""
    found = []
    free = 0  # a local part holds no "@", so it begins after the last one, or after the last address
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (match := _DOMAIN.match(text, at)):
            free = match.end()
            found.append(("email", start, free))
        at = text.find("@", free)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _votes(text: str, kind: str, start: int, end: int) -> str:
    """What the labelers say on a span, and the signs that the classifier reads: votes|digits|separators."""
    own = text[start:end]
    digits = "".join(_DIGIT.findall(own))
    before = text[max(0, start - 30) : start]
    context = "+" if _CONTEXT[kind].search(before) else "-" if _OTHER.search(before) else "."
    shape = known = check = "."
    if kind == "card":
        shape, known, check = "-+"[bool(_CARD_SHAPE.fullmatch(own))], "-+"[digits.startswith(_ISSUERS)], "-+"[luhn(digits)]
    elif kind == "phone":
        shape, known = "-+"[own[0] == "+" or bool(_PHONE_SHAPE.fullmatch(own))], "-+"[9 <= len(digits) <= 12]
    elif kind == "email":
        shape, known = "-+"["@" in own or own.count("(") + own.count("[") > 1], "-+"[own.rpartition(".")[2].strip(" )]").lower() in _ENDINGS]
    else:
        shape = "+"
    return f"{shape}{known}{context}{check}|{min(len(digits), 20)}|{min(4, sum(not c.isalnum() for c in own))}"


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further spans that may be personal data and don't touch the exact ones."""
    loose = [("email", *m.span()) for m in _SPELLED.finditer(text)] if "(" in text or "[" in text else []
    for m in _GROUPED.finditer(text) if _DIGIT.search(text) else ():
        digits = len(_DIGIT.findall(m[0]))
        if 9 <= digits <= 19:
            loose.append(("phone" if digits < 13 else "card", *m.span()))
    free, edges = [], sorted((s, e) for _, s, e in taken)
    starts = [s for s, _ in edges]
    for kind, s, e in sorted(loose, key=lambda x: x[1]):
        k = bisect_left(starts, e)
        if (not k or edges[k - 1][1] <= s) and (not free or free[-1][2] <= s):
            free.append((kind, s, e))
    return free


@F.arrow_udf(ArrayType(StringType()))
def _signs(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts.to_pylist():
        exact = exact_spans(text or "")
        found.append([f"{kind}|{_votes(text, kind, s, e)}" for kind, s, e in (*exact, *_candidates(text or "", exact))])
    return pa.array(found, pa.list_(pa.string()))


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """P(true) for each vote pattern (rows of +1, -1, 0), by expectation-maximisation.

    Each labeler has its own chance to say yes on true and on false spans; silence says nothing.
    """
    truth = np.clip(0.5 + 0.4 * np.sign(votes.sum(axis=1)), 0.1, 0.9)
    for _ in range(rounds):
        share = np.clip((counts * truth).sum() / counts.sum(), 0.01, 0.99)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for vote in votes.T:
            yes = [((counts * t * (vote > 0)).sum() + 2 * p) / ((counts * t * (vote != 0)).sum() + 2) for t, p in ((truth, 0.8), (1 - truth, 0.2))]
            odds += np.where(vote > 0, np.log(yes[0] / yes[1]), np.where(vote < 0, np.log((1 - yes[0]) / (1 - yes[1])), 0))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def _features(signs: str) -> np.ndarray:
    kind, votes, digits, separators = signs.split("|")
    own = [k == kind for k in KINDS] + [v == s for v in votes for s in "+-"]
    return np.array([1, *own, int(digits) / 10, (int(digits) / 10) ** 2, int(separators) / 4], float)


@dataclass
class SpanModel:
    """Weights of the span classifier."""

    weights: np.ndarray

    def probability(self, signs: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(_features(signs) @ self.weights, -30, 30))))

    def find(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All spans of a text: kind, start, end, and whether an exact rule gave it; by kind, then start."""
        text = text or ""
        exact = exact_spans(text)
        more = [c for c in _candidates(text, exact) if self.probability(f"{c[0]}|{_votes(text, *c)}") >= SURE]
        spans = [(*s, True) for s in exact] + [(*s, False) for s in more]
        return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))

    def spans(self, text: Column) -> Column:
        """The spans of each text, as an array of (kind, start, end, exact)."""
        model = self
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])

        @F.arrow_udf("array<struct<kind:string,start:int,end:int,exact:boolean>>")
        def found(texts: pa.Array) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end", "exact"), s, strict=True)) for s in model.find(t)] for t in texts.to_pylist()], pa.list_(kind))

        return found(text)

    def redact(self, text: Column) -> Column:
        """Each text with its spans replaced by their kind, as in <EMAIL>; where spans overlap, by the first's.  NULL stays NULL."""
        model = self

        @F.arrow_udf("string")
        def clean(texts: pa.Array) -> pa.Array:
            return pa.array([t if t is None else redacted(t, model.find(t)) for t in texts.to_pylist()], pa.string())

        return clean(text)


def redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace spans by their kind; overlapping spans become one gap."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def learn_span_model(docs: DataFrame) -> SpanModel:
    """Learn from the votes on every span of every text.

    Only counts per vote pattern reach the driver: a few thousand at most, whatever the input.  Without
    any span the model accepts no candidate.
    """
    signs = docs.select(F.explode(_signs(F.col("text").cast("string"))).alias("signs")).groupBy("signs").count()
    table = signs.orderBy("signs").toPandas()
    if not len(table):
        return SpanModel(np.array([-30.0] + [0.0] * (len(_features("email|....|0|0")) - 1)))
    votes = np.array([[{"+": 1, "-": -1, ".": 0}[v] for v in s.split("|")[1]] for s in table["signs"]])
    counts = table["count"].to_numpy(float)
    truth = labeler_reliability(votes, counts)
    x = np.array([_features(s) for s in table["signs"]])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (chance - truth)) + 1e-4 * weights
        curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return SpanModel(weights)
