"""Personal data in texts: fixed patterns with checks, and credentials found by weak supervision.

Four kinds have exact definitions (email, ip, card, phone). Credentials such as passwords and access tokens
have none, so three labelers vote on every candidate: its shape, a list of words before it, and the
punctuation around it. Expectation-maximisation estimates how reliable each labeler is from the votes alone,
and its posteriors train a logistic classifier over the candidates' features. Only counts of vote and feature
combinations, of which there are a fixed number, leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.storage import stored

# A match starts where a run of its characters starts or where the last match ended (\G), and loops don't
# backtrack, so that time stays in proportion to the text.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET_WORDS = "password passwd pwd passphrase passwort contraseña token secret apikey api_key api-key key credential auth"
_LISTED = f"(?:{'|'.join(SECRET_WORDS.split())})"
#: A listed word and what assigns a value to it.
_ASSIGNED = rf"(?iu:(?=[a-z])(?<!\p{{L}}){_LISTED})[\"']?[ \t]{{0,8}}[=:]{{1,2}}[ \t]{{0,8}}"
#: Candidates for credentials: any value assigned to a listed word, up to its closing quote if it has one or else to
#: white space or the next parameter of a URL, and elsewhere runs of ten or more characters with a digit.
SECRET = (
    _ASSIGNED + r"""(?:"[^"\n]++(?=")|'[^'\n]++(?=')|["']?[^\s"'&]++(?:&(?![A-Za-z0-9_]++=)[^\s"'&]++){0,20}+)"""
    r"|(?<![A-Za-z0-9_+/.@-])(?!//)(?=[A-Za-z_+/.-]*+[0-9])(?=[A-Za-z0-9_+/.-]{9}[A-Za-z0-9_+/-])"
    r"[A-Za-z0-9_+/-]++(?:\.[A-Za-z0-9_+/-]++){0,20}+(?!@[A-Za-z0-9])"
    rf"(?!(?iu:(?<={_LISTED}))[\"']?[ \t]{{0,8}}[=:])"
)
#: Characters before a candidate that the context labelers see.
CONTEXT = 24


def _spans(text: Column, pattern: str) -> Column:
    """All matches with start and end (exclusive) in code points, and the text just before them."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def add(seen: Column, x: Column) -> Column:
        at = seen["at"] + F.length(x["gap"])
        end = at + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(at.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), seen["out"])
                        .otherwise(F.concat(seen["out"], F.array(span))).alias("out"))

    pairs = F.arrays_zip(between.alias("gap"), found.alias("value"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda seen: seen["out"])).otherwise(none)


def _candidates(text: Column) -> Column:
    """Spans of ``SECRET``, without the word that a value is assigned to and the punctuation after it."""
    def value_only(x: Column) -> Column:
        lead = F.regexp_extract(x["value"], f"^{_ASSIGNED}[\"']?", 0)
        value = F.substring(x["value"], F.length(lead) + 1, F.length(x["value"]))
        value = F.when(lead == "", value).otherwise(F.regexp_replace(value, "(?<![,;.:)\\]}>])[,;.:)\\]}>]++$", ""))
        start = x["start"] + F.length(lead)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        F.right(F.concat(x["before"], lead), F.lit(CONTEXT)).alias("before"))

    return F.filter(F.transform(_spans(text, SECRET), value_only), lambda x: F.trim(x["value"]) != "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        small = lambda part: F.when(F.length(short(part)) <= 3, short(part).cast("int") <= 255).otherwise(False)
        return F.forall(F.split(value, "\\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(x: Column) -> Column:
    """One digit a labeler: 0 no, 1 yes, 2 abstains."""
    digits = F.length(F.regexp_replace(x["value"], "[^0-9]", ""))
    letters = F.length(F.regexp_replace(x["value"], "[^A-Za-z]", ""))
    word = F.lower(F.regexp_extract(x["before"], "([\\p{L}_-]+)[^\\p{L}]*$", 1))
    shape = F.when((digits >= 4) & (letters >= 2), 1).when((digits < 2) | (letters == 0), 0).otherwise(2)
    listed = F.when(word.rlike(f"(?:^|[_-]){_LISTED}$"), 1).otherwise(0)
    context = F.when(x["before"].rlike("[=:]\\s*[\"']?$"), 1).when(x["before"].rlike("[\\p{L},.] $"), 0).otherwise(2)
    return F.concat(shape.cast("string"), listed.cast("string"), context.cast("string"))


def _features(x: Column) -> Column:
    """One digit a feature, 0 or 1: long, all hexadecimal, many digits, assigned, after a listed word."""
    length = F.length(x["value"])
    digits = F.length(F.regexp_replace(x["value"], "[^0-9]", ""))
    bits = [length >= 16, x["value"].rlike("^[0-9a-fA-F]+$"), digits * 5 >= length,
            x["before"].rlike("[=:]\\s*[\"']?$"), F.substring(_votes(x), 2, 1) == "1"]
    return F.concat(*[F.when(b, "1").otherwise("0") for b in bits])


def estimate_reliability(votes: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Posterior of "credential" for each combination of votes, by expectation-maximisation.

    Starts from the majority of the votes cast; labelers are taken as independent given the truth.
    """
    posterior = {}
    for v in votes:
        cast = [int(x) for x in v if x != "2"]
        posterior[v] = (sum(cast) + 0.5) / (len(cast) + 1)
    for _ in range(rounds):
        yes = sum(n * posterior[v] for v, n in votes.items())
        no = sum(votes.values()) - yes
        odds = {v: math.log((yes + 1) / (no + 1)) for v in votes}
        for k in range(len(next(iter(votes), ""))):
            for choice in "012":
                said = [v for v in votes if v[k] == choice]
                if said:
                    in_yes = (sum(votes[v] * posterior[v] for v in said) + 1) / (yes + 3)
                    in_no = (sum(votes[v] * (1 - posterior[v]) for v in said) + 1) / (no + 3)
                    for v in said:
                        odds[v] += math.log(in_yes / in_no)
        posterior = {v: 1 / (1 + math.exp(-max(-30, min(30, o)))) for v, o in odds.items()}
    return posterior


def train_classifier(examples: dict[str, tuple[float, float]], steps: int = 500) -> list[float]:
    """Logistic weights (last: intercept) from (credentials, others) counts of each combination of features."""
    width = len(next(iter(examples), "")) + 1
    weights = [0.0] * width
    total = sum(a + b for a, b in examples.values()) or 1
    for _ in range(steps):
        slope = [-0.001 * w for w in weights]
        for key, (yes, no) in examples.items():
            x = [int(c) for c in key] + [1]
            score = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += v * (yes - (yes + no) * score) / total
        weights = [w + 2 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: arrays of ``(start, kind_no, kind, end)``, sorted.

    ``base`` has the kinds with exact definitions, ``spans`` also has ``secret``. Positions count code points;
    the end is exclusive. Kinds may overlap each other, but a secret never overlaps another kind. A null or
    empty text has no spans. Returns one row for each row of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))

    def valid(no: int, kind: str) -> Column:
        spans = F.filter(_spans(text, KINDS[kind]), lambda x: _valid(kind, x["value"]))
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(no).alias("kind_no"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    base = F.array_sort(F.concat(*[valid(no, kind) for no, kind in enumerate(KINDS)]))
    secrets = F.transform(_candidates(text), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), _votes(x).alias("votes"), _features(x).alias("features")))
    found = stored(docs.select("doc_id", base.alias("base"), secrets.alias("candidates")), "spans")

    seen = (found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()).collect()
    votes: dict[str, int] = {}
    for r in seen:
        votes[r["votes"]] = votes.get(r["votes"], 0) + r["count"]
    posterior = estimate_reliability(votes)
    examples: dict[str, tuple[float, float]] = {}
    for r in seen:
        yes, no = examples.get(r["features"], (0.0, 0.0))
        p = posterior[r["votes"]]
        examples[r["features"]] = (yes + p * r["count"], no + (1 - p) * r["count"])
    weights = train_classifier(examples)
    accepted = [k for k in examples if sum(w * int(c) for w, c in zip(weights, k + "1")) > 0]

    free = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    secret = F.transform(
        F.filter("candidates", lambda c: c["features"].isin(accepted) & free(c)),
        lambda c: F.struct(c["start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"),
                           F.lit("secret").alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", secret)).alias("spans"))
