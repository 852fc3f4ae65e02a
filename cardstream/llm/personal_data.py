"""Personal data in texts: four exact formats, and further secrets found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed formats. Secrets such as
passwords, access keys and tokens have none, and no labelled examples exist. Every long word of
letters and digits is a candidate. Four labelers vote on it: its format (regular expression), the name before it
(gazetteer), the signs around that name (context) and its mix of characters (shape). Expectation
maximisation over the counts of vote patterns estimates how reliable each labeler is, and with that
how likely each pattern is a secret. A logistic classifier is trained on these likelihoods and on
what the labelers do not see: whether the word is long, mixes capital and small letters, and has its
digits scattered. It decides which candidates become spans.

Texts are only touched by Spark's own column functions. Fitting works on a table of at most 128 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Formats by kind, in the order in which spans of one start are listed. Possessive quantifiers keep
#: the time and the stack bounded on long runs; "after the last match or at the start of a run" is
#: where the leftmost match begins.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = "secret"
#: Words of at least 12 letters and digits, with both among them.
_CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{12})(?=[0-9]*+[A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_BEFORE = 24
#: Matches are placed in blocks of this many first, as a list that grows is copied at each step.
_BLOCK = 256

#: Access keys by prefix, and long hexadecimal words.
_SECRET_FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_?[0-9A-Za-z]{30,}|sk[0-9A-Za-z]{20,}|[0-9a-f]{16,})$"
#: Names that introduce secrets.
_SECRET_NAMES = r"(?i)(?:passw(?:or)?d|passwort|pwd|secret|token|api.?key|access.?key|credential|auth)"
_ASSIGNED = r"[=:]\s*[\"']?$"
LABELERS = ("format", "name", "context", "shape")


_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _spans(text: Column, pattern: str) -> Column:
    """All matches with start and end in characters, their value, and the characters before them."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(
        F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        lambda x: x["value"].isNotNull(),
    )
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        before = F.substring(x["gap"], -_BEFORE, _BEFORE)
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def place(block: Column) -> Column:
        """The spans of a block from its own start, and its length."""
        return F.aggregate(block, start, add)

    def cut(pairs: Column) -> Column:
        begins = F.when(F.size(pairs) > 0, F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK)))
        return F.transform(begins, lambda k: place(F.slice(pairs, k, F.lit(_BLOCK))))

    # As the only element of a list, the matches are found once and not anew for each block.
    blocks = F.get(F.transform(F.array(pairs), cut), F.lit(0))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(
            block["found"],
            lambda x: F.struct((x["start"] + done["at"]).alias("start"), (x["end"] + done["at"]).alias("end"), x["value"], x["before"]),
        )
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    whole = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    return F.coalesce(F.aggregate(blocks, whole, join, lambda done: F.flatten(done["found"])), none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        twice = F.when(k % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _votes(x: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate, then what only the classifier sees of it."""
    letters, digits = (F.length(F.regexp_replace(x["value"], p, "")) for p in ("[^A-Za-z]", "[^0-9]"))
    return {
        "format": x["value"].rlike(_SECRET_FORMATS),
        "name": x["before"].rlike(_SECRET_NAMES),
        "context": x["before"].rlike(_ASSIGNED),
        "shape": (letters >= 2) & (digits >= 2),
        "long": F.length(x["value"]) >= 18,
        "cased": x["value"].rlike("[a-z]") & x["value"].rlike("[A-Z]"),
        "scattered": x["value"].rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]"),
    }


def _reliabilities(rows: list[tuple[list[int], int]]) -> list[float]:
    """Likelihood of a secret for each vote pattern, by expectation maximisation.

    ``rows`` are vote patterns with their counts. Labelers are taken to err independently; they
    start as right four times in five.
    """
    total = sum(n for _, n in rows)
    share, hit, false = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    likely = [0.5] * len(rows)
    for _ in range(50):
        for k, (votes, _) in enumerate(rows):
            yes, no = share, 1 - share
            for v, h, f in zip(votes, hit, false, strict=False):
                yes *= h if v else 1 - h
                no *= f if v else 1 - f
            likely[k] = yes / (yes + no)
        secrets = sum(p * n for p, (_, n) in zip(likely, rows, strict=True))
        share = (secrets + 1) / (total + 2)
        for j in range(len(LABELERS)):
            voted = sum(p * n for p, (votes, n) in zip(likely, rows, strict=True) if votes[j])
            others = sum((1 - p) * n for p, (votes, n) in zip(likely, rows, strict=True) if votes[j])
            # A labeler is never taken for worse than it was built to be.
            hit[j] = min(0.99, max(0.5, (voted + 4) / (secrets + 5)))
            false[j] = min(0.2, max(0.01, (others + 1) / (total - secrets + 5)))
    return likely


def _train(rows: list[tuple[list[int], int]], likely: list[float]) -> list[float]:
    """Weights of a logistic classifier on votes and other features, the last one constant."""
    total = sum(n for _, n in rows)
    weights = [0.0] * (len(rows[0][0]) + 1)
    for _ in range(2000):
        slope = [1e-4 * w for w in weights]
        for (votes, n), p in zip(rows, likely, strict=True):
            features = [*votes, 1]
            guess = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, features, strict=True))))
            for j, f in enumerate(features):
                slope[j] += (guess - p) * f * n / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def fit_secret_classifier(docs: DataFrame, text: str = "text") -> list[float] | None:
    """Learn from all candidates of all texts how to tell secrets; None if there are no candidates."""
    votes = {name: vote.cast("int").alias(name) for name, vote in _votes(F.col("x")).items()}
    found = docs.select(F.explode(_spans(F.col(text), _CANDIDATE)).alias("x")).select(*votes.values())
    counts = found.groupBy(*votes).count().orderBy(*votes).collect()
    rows = [([int(r[name] or 0) for name in votes], r["count"]) for r in counts]
    return _train(rows, _reliabilities(rows)) if rows else None


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, an array of ``start``, ``place`` (of the kind in the list), ``end`` and ``kind``.

    Starts and ends count characters, the end is exclusive, and spans are sorted by start and kind.
    Matches of a kind never overlap; those that fail the kind's check are dropped. Secrets that
    overlap a span of a fixed format are left out. Null and empty texts have no spans, and repeated
    rows get equal ones. A column named ``spans`` is replaced.
    """
    weights = fit_secret_classifier(docs, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [*FORMATS, SECRET]

    def named(kind: str, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda x: F.struct(
                x["start"].alias("start"), F.lit(kinds.index(kind)).alias("place"), x["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )

    def valid(kind: str) -> Column:
        return F.filter(_spans(whole, FORMATS[kind]), lambda x: _valid(kind, x["value"]))

    fixed = F.concat(*(named(kind, valid(kind)) for kind in FORMATS))
    found = docs.withColumn("_fixed", fixed)
    if weights is None:
        return found.withColumn("spans", F.array_sort("_fixed")).drop("_fixed")

    def is_secret(x: Column) -> Column:
        score = F.lit(weights[-1])
        for vote, weight in zip(_votes(x).values(), weights, strict=False):
            score = score + F.when(vote, weight).otherwise(0.0)
        apart = ~F.exists("_fixed", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return (score > 0) & apart

    secrets = named(SECRET, F.filter(_spans(whole, _CANDIDATE), is_secret))
    return found.withColumn("spans", F.array_sort(F.concat("_fixed", secrets))).drop("_fixed")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda x: x["kind"] != SECRET)
    return found.select(
        "doc_id",
        *(count(kind) for kind in FORMATS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        (F.size("spans") > 0).alias("has_personal_data"),
    )
