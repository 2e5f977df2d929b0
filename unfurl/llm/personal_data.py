"""Personal data in texts: rule matches, and wider candidates judged by boosted trees.

Four rules find well-formed e-mail addresses, IP addresses, payment cards and phone numbers. Wide
generators also propose anything that looks like a number or a disguised address, overlaps included.
Gradient-boosted trees learn from all of these which are rule finds or would be without their
disguise, by their format and the text before them. They do not see the checks themselves (digit sums,
ranges). Candidates are added to the finds if they score above a threshold that held its precision on a
third of the candidates, kept apart. Candidates with equal features are one weighted example, so the
trees see the whole corpus without holding a row per candidate.

All texts are handled by SQL functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
BINS = 256  # values of a feature that the trees can tell apart
PRECISION = 0.95  # that a threshold has to reach on the part kept apart
CONTEXT = 24  # characters before a candidate that count as its context

# Possessive quantifiers and the look-behinds leave the matches as they are, but keep the time linear and
# the stack flat on long runs. \G lets a match begin where the last one ended inside a run.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CHECKS = {
    "email": "true",
    "ip": "forall(split(x.text, '[.]'), p -> length(trim(leading '0' from p)) <= 3 and int(right(p, 3)) <= 255)",
    "card": "length(translate(x.text, ' -', '')) between 12 and 19 and luhn_check(translate(x.text, ' -', ''))",
    "phone": "length(regexp_replace(x.text, '[^0-9]', '')) between 9 and 15",
}
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "address": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)*+",
}
# A candidate without its disguise, and the kinds whose rule and check then hold for it.
PLAIN = r"""case generator when 'address' then
    regexp_replace(regexp_replace(text, r'(?i)\x20?[(\[]at[)\]]\x20?', '@'), r'(?i)\x20?[(\[]dot[)\]]\x20?', '.')
    else translate(text, ' ().-', '') end"""
WELL_FORMED = " or ".join(f"(plain rlike r'{RULES[kind]}' and {CHECKS[kind].replace('x.text', 'plain')})"
                          for kind in ("email", "card", "phone"))
FEATURES = {
    "digits": "length(regexp_replace(text, '[^0-9]', ''))",
    "length": "length(text)",
    "gaps": "length(regexp_replace(text, '[^ -]', ''))",
    "dots": r"length(regexp_replace(regexp_replace(text, r'(?i)[(\[]dot[)\]]', '.'), '[^.]', ''))",
    "plus": "int(startswith(text, '+'))",
    "bracket": "int(contains(text, '('))",
    "at_sign": "int(text rlike '(?i)[(\\\\[]at')",
    "first_digit": "int(coalesce(try_cast(substr(regexp_replace(text, '[^0-9]', ''), 1, 1) as int), -1))",
    "named": "int(before rlike '(?i)(phone|tel|call|fax|mobile|card|visa|account|mail|contact|address)')",
    "after_sign": "int(before rlike '[=#$%/_-] ?$')",
    "after_word": "int(before rlike '[a-z] $')",
}
GUESS = """case when generator = 'address' then 'email' when text rlike '^[0-9]+([.][0-9]+){3}$' then 'ip'
           when length(regexp_replace(text, '[^0-9]', '')) >= 12 and not startswith(text, '+') then 'card' else 'phone' end"""


def _located(found: str, gaps: str) -> Column:
    """Matches with their start, summed up from the lengths of the matches and of the text between them."""
    return F.expr(f"""aggregate(
        zip_with(slice({gaps}, 1, size({found})), {found}, (gap, text) -> struct(length(gap) as gap, text as text)),
        struct(0 as at, cast(array() as array<struct<start: int, text: string>>) as found),
        (done, x) -> struct(done.at + x.gap + length(x.text) as at,
                            concat(done.found, array(struct(done.at + x.gap as start, x.text as text))) as found),
        done -> done.found)""")


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """A column per pattern with its matches in ``text``, leftmost and without overlaps."""
    for name, pattern in patterns.items():
        docs = docs.withColumn(f"{name}_found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    none = F.expr("cast(array() as array<struct<start: int, text: string>>)")
    located = {name: F.when(F.size(f"{name}_found") == 0, none).otherwise(
        _located(f"{name}_found", f"split(text, r'{pattern}', -1)")) for name, pattern in patterns.items()}
    return docs.select("doc_id", "text", *[x for x in docs.columns if x in ("base",)],
                       *[column.alias(name) for name, column in located.items()])


def _scan(docs: DataFrame) -> DataFrame:
    """Per document the rules' finds (``base``) and the generators' candidates."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    finds = _matches(texts, RULES)
    checked = [F.expr(f"""transform(filter({kind}, x -> {CHECKS[kind]}),
                          x -> struct('{kind}' as kind, x.start as start, x.start + length(x.text) as end))""")
               for kind in KINDS]
    wide = _matches(finds.select("doc_id", "text", F.concat(*checked).alias("base")), GENERATORS)
    candidates = [F.expr(f"""transform({name}, x -> struct('{name}' as generator, x.start as start, x.text as text,
        substring(text, greatest(x.start - {CONTEXT}, 0) + 1, least(x.start, {CONTEXT})) as before))""")
        for name in GENERATORS]
    return wide.select("doc_id", "base", F.concat(*candidates).alias("candidates"))


def _examples(candidates: DataFrame) -> DataFrame:
    """The different features and labels of all candidates, how often each occurs, and whether that part is kept apart."""
    apart = (F.crc32(F.concat_ws(":", "doc_id", "start")) % 3 == 0).alias("apart")
    return candidates.groupBy(*FEATURES, "label", apart).agg(F.count("*").cast("double").alias("weight"))


def _added(scanned: DataFrame) -> DataFrame:
    """Candidates that the trees accept and no rule has found: ``doc_id`` and an array of spans."""
    candidates = (scanned.select("doc_id", "base", F.explode("candidates").alias("x")).select("doc_id", "base", "x.*")
                  .withColumn("end", F.expr("start + length(text)"))
                  .withColumn("found", F.expr("exists(base, b -> b.start < end and b.end > start)"))
                  .withColumn("plain", F.expr(PLAIN)).withColumn("label", F.expr(f"double(found or {WELL_FORMED})"))
                  .withColumns({name: F.expr(feature) for name, feature in FEATURES.items()}))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vectors.transform(stored(_examples(candidates), "candidate-examples"))
    learn = examples.where("not apart")
    none = scanned.select("doc_id", F.expr("cast(null as array<struct<kind: string, start: int, end: int>>) as added")).limit(0)
    if learn.select("label").distinct().count() < 2:
        return none
    model = GBTClassifier(maxIter=10, maxDepth=3, maxBins=BINS, seed=1, weightCol="weight").fit(learn)

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("score", vector_to_array("probability")[1])

    threshold, right, all_rows = None, 0, 0
    steps = (score(examples.where("apart")).groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("rows")).orderBy(F.desc("step")))
    for step in steps.collect():
        right, all_rows = right + step.right, all_rows + step.rows
        if right >= PRECISION * all_rows:
            threshold = step.step / 100
    if threshold is None:
        return none
    return (score(vectors.transform(candidates.where("not found"))).where(F.col("score") >= threshold).groupBy("doc_id")
            .agg(F.collect_list(F.expr(f"struct({GUESS} as kind, start as start, end as end)")).alias("added")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the rules' finds (``base``) and all redactions (``spans``), in text order.

    Both are arrays of kind, start and end. Takes ``doc_id`` (unique) and ``text``; other columns are
    ignored. Null and empty texts hold nothing. Without enough candidates to learn from, the rules stand alone.
    """
    scanned = stored(_scan(docs), "personal-data")
    order = reduce(lambda rest, kind: f"when x.kind = '{kind[1]}' then {kind[0]} {rest}", enumerate(KINDS), "")
    ordered = """transform(array_sort(transform({spans}, x -> struct(x.start as start, case %s end as rank,
                           x.end as end, x.kind as kind))), x -> struct(x.kind as kind, x.start as start, x.end as end))""" % order
    return scanned.join(_added(scanned), "doc_id", "left").select(
        "doc_id", F.expr(ordered.format(spans="base")).alias("base"),
        F.expr(ordered.format(spans="if(added is null, base, concat(base, added))")).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per text of ``documents``: counts by kind, a checksum of the rules' finds, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    joined = "array_join(transform({0}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("base")), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))
