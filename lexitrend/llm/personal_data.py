"""Personal data in texts, with labelers of unknown reliability that vote on each candidate.

Addresses and numbers of a certain form are always personal data. For looser forms three
labelers vote: one on the exact form, one by lists of known prefixes and endings, one by the
words before. Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is, without labelled data, and a span classifier is trained on the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm.spans import apart, count_kind, find_spans, masked, span_list
from lexitrend.settings import stored

_LOCAL = r"[A-Za-z0-9._%+-]"
# Certain forms: (kind, pattern). A run is read once: from its start or where a match ended.
CERTAIN = [
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
# Looser forms: (kind, pattern, exact form, known prefixes or endings, words before).
LOOSE = [
    ("local_phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9-])",
     r"^\(?[2-9][0-9]{2}\)?[-.\x20]*[2-9]", r"^\(?(?:2[01]2|3[01]2|41[05]|61[79]|70[23]|80[05]|888|877|91[78])",
     r"(?i)(?:phone|tel|call|fax|mobile|cell|rufnummer|m[oó]vil)\W*(?:\w+\W+)?$"),
    ("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
     r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^[0-7]", r"(?i)(?:ssn|social security|id number)\W*(?:\w+\W+)?$"),
    ("bank_account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+",
     r"^[A-Z]{2}[0-9]{2}(?:[A-Z]{4})?[0-9]{10,}$", r"^(?:DE|FR|ES|GB|IT|NL|AT|BE|CH|PL|PT|SE)",
     r"(?i)(?:iban|account|konto|compte|cuenta)\W*(?:\w+\W+)?$"),
]
VOTES = ["by_form", "by_list", "by_context"]
FEATURES = ["kind", "width", *VOTES]


def certain_spans(text: Column) -> Column:
    """Spans that are personal data by their form alone."""
    def holds(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        size = F.length(digits)
        return (F.when(span["kind"] == "ip", F.forall(F.split(span["value"], r"\."),
                                                      lambda part: part.cast("double") <= 255))
                .when(span["kind"] == "card", size.between(12, 19) & F.call_function("luhn_check", digits))
                .when(span["kind"] == "phone", size.between(9, 15)).otherwise(True))

    return F.filter(F.concat(*[find_spans(text, kind, i, p) for i, (kind, p) in enumerate(CERTAIN)]), holds)


def voted(spans: DataFrame) -> DataFrame:
    """Votes, true or false, of the three labelers on each loose span, by its own and nearby text."""
    def vote(at: int) -> Column:
        text = F.col("span.before") if at == 4 else F.col("span.value")
        choice = F.lit(False)
        for row in LOOSE:
            choice = F.when(F.col("span.kind") == row[0], text.rlike(row[at])).otherwise(choice)
        return choice

    return spans.withColumns({name: vote(2 + i) for i, name in enumerate(VOTES)}).withColumns(
        {"kind": F.col("span.kind"), "width": F.least(F.length("span.value"), F.lit(40))})


def reliabilities(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The chance that a span is personal data for each vote pattern, from the patterns' counts.

    Each labeler has a rate of true votes on personal data and on other spans. They start out
    better than chance and are estimated in turn with the spans' chances.
    """
    share, hit, false = 0.5, [0.8] * len(VOTES), [0.2] * len(VOTES)
    chance: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            yes = share * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            no = (1 - share) * math.prod(f if v else 1 - f for v, f in zip(votes, false))
            chance[votes] = yes / (yes + no)
        yes = sum(n * chance[v] for v, n in patterns)
        no = sum(n * (1 - chance[v]) for v, n in patterns)
        share = (yes + 1) / (yes + no + 2)
        hit = [(sum(n * chance[v] for v, n in patterns if v[i]) + 4) / (yes + 5) for i in range(len(VOTES))]
        false = [(sum(n * (1 - chance[v]) for v, n in patterns if v[i]) + 1) / (no + 5) for i in range(len(VOTES))]
    return chance


def _lookup(values: dict[str, float], key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(table[key], F.lit(0.0))


def span_classifier(spans: DataFrame) -> Column:
    """A condition on voted spans that holds for personal data, trained on these spans.

    Only counts come to the driver: one for each vote pattern, then one for each value of a
    feature. The classifier adds up the log odds of a span's feature values.
    """
    patterns = [(tuple(row[v] for v in VOTES), row["count"]) for row in spans.groupBy(*VOTES).count().collect()]
    if not patterns:
        return F.lit(False)
    chance = _lookup({"".join("ny"[v] for v in votes): c for votes, c in reliabilities(patterns).items()},
                     F.concat(*[F.when(F.col(v), "y").otherwise("n") for v in VOTES]))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                                 for f in FEATURES])).alias("at")
    sums = (spans.withColumn("chance", chance).select("chance", values)
            .groupBy("at.feature", "at.value").agg(F.sum("chance"), F.sum(1 - F.col("chance"))).collect())
    yes = sum(row[2] for row in sums) / len(FEATURES)
    no = sum(row[3] for row in sums) / len(FEATURES)
    score = F.lit(math.log((yes + 1) / (no + 1)))
    for feature in FEATURES:
        odds = {row[1]: math.log((row[2] + 1) / (yes + 2) * (no + 2) / (row[3] + 1))
                for row in sums if row[0] == feature}
        score = score + _lookup(odds, F.col(feature).cast("string"))
    return score > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as the struct ``doc``, with arrays of spans, ``certain`` and ``likely``.

    Null and empty texts have no spans; repeated rows are reported each; any columns may follow.
    Candidates that overlap a certain span are left out before the vote.
    """
    text = F.coalesce("text", F.lit(""))
    loose = F.concat(*[find_spans(text, row[0], len(CERTAIN) + i, row[1]) for i, row in enumerate(LOOSE)])
    rows = stored(docs.select(F.struct("*").alias("doc"), certain_spans(text).alias("certain"), loose.alias("loose"))
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    rows = rows.withColumn("loose", apart(F.col("loose"), F.col("certain")))
    spans = voted(rows.where(F.size("loose") > 0).select("row", F.explode("loose").alias("span")))
    likely = spans.where(span_classifier(spans)).groupBy("row").agg(F.collect_list("span").alias("likely"))
    return (rows.join(likely, "row", "left")
            .select("doc", "certain", F.coalesce("likely", F.filter("loose", lambda s: F.lit(False))).alias("likely")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind in brackets."""
    found = find_personal_data(docs)
    text = masked(F.col("doc.text"), F.concat("certain", "likely")).alias("text")
    return found.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc.doc_id", *[count_kind(F.col("certain"), kind).alias(f"n_{kind}") for kind, _ in CERTAIN],
        F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"),
        span_list(F.concat("certain", "likely")).alias("spans"))
