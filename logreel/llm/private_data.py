"""Find personal data with labelers whose votes are weighed without labels.

E-mail addresses, IP addresses, card numbers and telephone numbers in their
strict form are always found.  Looser forms (a telephone number without its
country code, an address spelled with "at" and "dot", a card number in groups
that fails its check digit) are candidates.  Three labelers vote on every
candidate, strict ones included: its form, a gazetteer and the words before it.

Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is and how likely each pattern is personal data.  A
logistic classifier trained on these probabilities then decides on each looser
span.  Only SQL functions run on the texts; what reaches the driver is one
count for each kind, length class and vote pattern.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logreel.llm import spans as S
from logreel.plans.bounded import materialize

KINDS = ["email", "ip", "card", "phone"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64}+\x20?[(\[]at[)\]]\x20?[a-z0-9-]{2,64}+\x20?[(\[]dot[)\]]\x20?[a-z]{2,12}",
    "card": r"(?<![0-9-])[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
#: Gazetteers: common endings of mail hosts; first digits of card issuers; country codes' first digits.
GAZETTEER = {"email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk)$", "ip": "^(?!0|127|255)", "card": "^[3-6]", "phone": r"^(\+[1-9]|\(?[2-9])"}
#: Words that announce each kind in English, German, French and Spanish.
CUES = {"email": "mail|contact|kontakt|correo|write", "ip": r"\bip\b|host|server|address|adresse", "card": "card|karte|carte|tarjeta|visa|pay", "phone": r"\btel|phone|call|fax|mobil|anruf|appel|llam"}
CONTEXT = 32
VOTERS = ["form", "listed", "cue"]
LEAST_PROBABILITY = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind in its strict form."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    size = lambda s: F.char_length(_digits(s["value"]))
    return {
        "email": S.matches(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(S.matches(text, IP), lambda s: F.rlike(s["value"], F.lit(rf"^{part}(?:\.{part}){{3}}$"))),
        "card": F.filter(S.matches(text, CARD), lambda s: F.when(size(s).between(16, 19), _luhn(_digits(s["value"]))).otherwise(False)),
        "phone": F.filter(S.matches(text, PHONE, F.contains(text, F.lit("+"))), lambda s: size(s).between(8, 15)),
    }


def _voted(text: Column, spans: Column, kind: str, form: int) -> Column:
    """Spans of one form with their kind, length class and the labelers' votes."""

    def vote(s: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), s["start"] + 1 - CONTEXT), F.least(s["start"], F.lit(CONTEXT)))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            F.least(F.lit(3), F.floor((s["end"] - s["start"]) / 8)).cast("int").alias("size"),
            F.lit(form).alias("form"),
            F.rlike(s["value"], F.lit(GAZETTEER[kind])).cast("int").alias("listed"),
            F.rlike(before, F.lit(f"(?i){CUES[kind]}")).cast("int").alias("cue"),
        )

    return F.transform(spans, vote)


def _candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """All strict and loose spans of each document with the labelers' votes."""
    t = F.col(text)
    strict = docs.select(key, text, *[spans.alias(f"_{kind}") for kind, spans in strict_spans(t).items()])
    taken = F.concat(*[f"_{kind}" for kind in KINDS])
    needs = {"email": F.contains(F.lower(t), F.lit("dot"))}
    loose = [_voted(t, S.clear_of(S.matches(t, pattern, needs.get(kind)), taken), kind, 0) for kind, pattern in LOOSE.items()]
    return strict.select(key, F.concat(*[_voted(t, F.col(f"_{kind}"), kind, 1) for kind in KINDS], *loose).alias("spans"))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each pattern's probability of being personal data, and how often
    each labeler votes for spans that are not and that are (2 rows).
    """
    p = np.clip(votes.mean(1), 0.1, 0.9)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        weights = np.stack([(1 - p) * counts, p * counts])
        rates = (weights @ votes + [[1], [2]]) / (weights.sum(1, keepdims=True) + 3)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        likely = np.log(prior)[:, None] + np.log(rates) @ votes.T + np.log(1 - rates) @ (1 - votes.T)
        p = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -30, 30)))
    return p, rates


def _describe(kind: int, size: int, votes: list[int]) -> list[float]:
    return [*(float(kind == k) for k in range(len(KINDS))), size / 3, *votes]


def fit_classifier(patterns: list[tuple[int, int, list[int], int]]) -> np.ndarray:
    """Weights of the span classifier from counts of (kind, length class, votes)."""
    if not patterns:
        return np.zeros(len(KINDS) + 1 + len(VOTERS))
    votes, counts = np.array([p[2] for p in patterns], float), np.array([p[3] for p in patterns], float)
    target, _ = reliabilities(votes, counts)
    x, w = np.array([_describe(*p[:3]) for p in patterns]), np.zeros(len(KINDS) + 1 + len(VOTERS))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.eye(len(w)), x.T @ (counts * (target - p)) - w)
    return w


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data in every whole text: ``key``, ``base`` and ``spans``.

    ``base`` holds the strict spans, ``spans`` also the looser ones that the
    classifier accepts; those overlap no strict span.  Both are sorted by
    kind, then start, and have ``start``, ``end`` and ``kind``.  Null and empty
    texts have no spans.  Other columns are ignored.
    """
    found = materialize(_candidates(docs.select(key, text), key, text))
    counted = found.select(F.inline("spans")).groupBy("order", "size", *VOTERS).count().collect()
    weights = fit_classifier(sorted((r["order"], r["size"], [r[v] for v in VOTERS], r["count"]) for r in counted))

    def accepted(s: Column) -> Column:
        score = sum((F.when(s["order"] == k, float(weights[k])).otherwise(0.0) for k in range(len(KINDS))), s["size"] / 3 * float(weights[len(KINDS)]))
        score = sum((s[v] * float(w) for v, w in zip(VOTERS, weights[len(KINDS) + 1 :])), score)
        return (s["form"] == 1) | (score >= float(np.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))))

    return found.select(
        key, S.ordered(F.filter("spans", lambda s: s["form"] == 1), "order", "start").alias("base"), S.ordered(F.filter("spans", accepted), "order", "start").alias("spans")
    )
