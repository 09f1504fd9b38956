"""Secrets in texts: candidates by pattern, false positives removed by a forest.

Everything runs as DataFrame expressions and Spark ML on the JVM. Candidates
are long runs of key characters that hold a digit, issued keys with dots, and
every value assigned to a credential's name. A random forest judges each
by its own shape (length, changes between letters and digits, variety,
dictionary words) and its surroundings (names, signs and quotes beside it, the
path of the text).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import let, running_sums
from clickpulse.llm.storage import stage
from clickpulse.session import table_path

BEFORE, AFTER = 48, 24
TRAINING_FINDINGS = 10000
SECRET = 0.5
LONG = 16
MASK = "[REDACTED]"

CREDENTIAL_NAMES = "token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth"
# Fixed beginnings of keys that large services issue.
ISSUED = "^(AKIA|ASIA|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|SG\\.|eyJ[\\w-]+\\.)"
# Bounded, as it is also looked for behind a value.
ASSIGNED = rf"(?i:{CREDENTIAL_NAMES})[\"'\w-]{{0,24}}\s{{0,3}}[=:]{{1,2}}\s{{0,3}}[\"'`]?"
# A quoted value ends at its quote, another one before closing signs.
VALUE = (r"(?:(?<=\")[^\s\"]+|(?<=')[^\s']+|(?<=`)[^\s`]+|"
         r"(?<![\"'`])[^\s\"'`=:,;](?:\S*[^\s\"'`,;.)\]}>])?)")
CANDIDATE = (rf"(?<=[=:\s\"'`])(?<=[=:]\s{{0,3}}[\"'`]?)(?<={ASSIGNED}){VALUE}|"
             # The possessive repetitions need no stack, however long a key is.
             r"(?<![A-Za-z0-9_+/-])(?:(?:SG|eyJ[\w-]+)\.[\w-]{16,}+(?:\.[\w-]++)*+|"
             r"(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2})")
# Assigned values that are no secrets themselves: constants, variables and calls.
REFERENCES = (r"^(?:(?:none|null|nil|true|false|undefined)$|[$<{%*]+[\w{(*]|"
              r"(?:os|self|this|process|config|settings)\.|\w+\()")
PLAIN_WORD = "^[A-Za-z]?[a-z]+$"
PLACEHOLDERS = "example|sample|dummy|placeholder|changeme|your[_-]|xxxx|test[_-]"
# Common words of identifiers and file names, which random keys do not contain.
DICTIONARY = ("access|account|admin|archive|build|change|class|client|commit|config|content|count|customer|"
              "data|date|default|document|error|event|example|file|format|group|header|image|index|input|item|"
              "large|library|list|local|main|message|method|model|module|name|number|object|order|output|page|"
              "part|path|point|product|public|report|request|response|result|return|sample|section|server|"
              "service|session|small|source|start|state|static|status|string|system|table|test|text|time|type|"
              "update|user|value|version|view|window")


def findings(documents: DataFrame) -> DataFrame:
    """Every candidate: doc_id, path, start (characters from 0), value, and
    the text just ``before`` and ``after`` it. A null text has none."""
    def items(values: Column, gaps: Column) -> Column:
        # The gaps and values alternate, so lengths up to a value give its start.
        steps = F.transform(values, lambda value, i: (F.length(value) + F.length(gaps[i])).cast("bigint"))
        return let(running_sums(steps), lambda ends: F.transform(values, lambda value, i: F.struct(
            (ends[i] - F.length(value)).alias("start"), value.alias("value"),
            F.right(gaps[i], F.lit(BEFORE)).alias("before"), F.left(gaps[i + 1], F.lit(AFTER)).alias("after"))))

    found = let(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, let(F.split("text", CANDIDATE), lambda gaps: items(values, gaps))))
    return documents.select("doc_id", "path", F.explode(found).alias("item")).select("doc_id", "path", "item.*")


def _has(column: str, pattern: str) -> Column:
    return F.coalesce(F.col(column).rlike("(?i)" + pattern), F.lit(False)).cast("double")


def _is_prose() -> Column:
    """A plain word after a colon, without quotes, as in "the secret: patience"."""
    return F.col("value").rlike(PLAIN_WORD) & F.col("before").rlike(r":\s+$")


def with_features(found: DataFrame) -> DataFrame:
    """Add the array ``features`` that the forest reads."""
    size = F.length("value").cast("double")
    share = [F.regexp_count("value", F.lit(pattern)) / size for pattern in (
        "[0-9]", "[A-Z]", "[a-z]", "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", "[_/+-]")]
    variety = F.size(F.array_distinct(F.split("value", ""))) / F.least(size, F.lit(40.0))
    known = 1 - F.length(F.regexp_replace("value", f"(?i){DICTIONARY}", "")) / size
    return found.withColumn("features", F.array(
        size, *share, variety, known, _has("path", "test|example|sample|fixture|doc"),
        _has("before", CREDENTIAL_NAMES), _has("before", r"[=:]\s*[\"'`]?$"), _has("before", r"[\"'`]$"),
        _has("after", r"^[\"'`]"), _has("before", PLACEHOLDERS), _has("value", ISSUED),
        _has("value", PLACEHOLDERS), _has("before", ASSIGNED + "$"), _has("value", REFERENCES),
        _is_prose().cast("double")))


def labelled_by_rule(found: DataFrame) -> DataFrame:
    """Findings that their surroundings settle, with a ``label``.

    1: letters and digits that begin like an issued key or are assigned to a
    credential's name. 0: plain numbers, placeholders, references to variables,
    words of prose, and values with several dictionary words. All others stay out. Use reviewed findings instead where
    there are any.
    """
    mixed = F.col("value").rlike("[A-Za-z]") & ~F.col("value").rlike("(?i)" + PLACEHOLDERS)
    named = F.col("before").rlike(ASSIGNED + "$")
    other = F.col("value").rlike("(?i)" + REFERENCES) | _is_prose()
    worded = F.regexp_count("value", F.lit(f"(?i){DICTIONARY}")) >= 2
    return found.withColumn("label", F.when(~mixed | worded | other, 0.0).when(
        named | F.col("value").rlike(ISSUED), 1.0)).where("label is not null")


def train(labelled: DataFrame, rows: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest from up to ``rows`` labelled findings per label (those with
    the smallest hashes), or None unless both labels occur."""
    order = F.xxhash64("value", "before")
    marked = with_features(labelled).select("label", "features", order.alias("order"))
    sample = stage(marked.where("label = 1").orderBy("order").limit(rows).unionByName(
        marked.where("label = 0").orderBy("order").limit(rows)).coalesce(1), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, featureSubsetStrategy="sqrt", seed=5)
    return forest.fit(sample.select("label", array_to_vector("features").alias("features")))


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score``, the share of trees that take a finding for a secret.
    Without a forest every candidate scores 1, as nothing can be ruled out."""
    if forest is None:
        return found.withColumn("score", F.lit(1.0))
    scored = forest.transform(with_features(found).withColumn("features", array_to_vector("features")))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def scan(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``documents`` (doc_id, text, path) with their score.

    ``labelled`` holds reviewed findings in the form of :func:`findings` plus
    ``label``; without it, findings that a rule can settle take their place."""
    found = stage(findings(documents), "findings")
    return judge(found, train(labelled_by_rule(found) if labelled is None else labelled))


def redact(documents: DataFrame, scored: DataFrame, least: float = SECRET) -> DataFrame:
    """Replace every secret in the texts by a mask; all rows and columns stay,
    whatever their names. Short values are masked only where no word character
    adjoins them, as other words may hold them."""
    secrets = (scored.where(F.col("score") >= least).groupBy(F.col("doc_id").alias("holder"))
               .agg(F.collect_set("value").alias("secrets")))
    whole = documents.select(F.struct("*").alias("row"), "text").join(
        secrets, F.col("row.doc_id").eqNullSafe(F.col("holder")), "left")
    gaps = F.when(F.col("secrets").isNotNull(), F.split("text", CANDIDATE))
    parts = lambda gaps: F.transform(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda value, i: F.concat(
        F.get(gaps, i), F.when(F.array_contains("secrets", value), F.lit(MASK)).otherwise(value)))
    found = let(gaps, lambda gaps: F.concat(F.array_join(parts(gaps), ""), F.element_at(gaps, -1)))
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))

    def mask(text: Column, value: Column) -> Column:
        literal = F.regexp_replace(value, "([^A-Za-z0-9])", r"\\$1")
        alone = F.concat(F.lit(r"(?<!\w)"), literal, F.lit(r"(?!\w)"))
        return F.when(~F.contains(text, value), text).when(
            F.length(value) >= LONG, F.replace(text, value, F.lit(MASK))).otherwise(
            F.regexp_replace(text, alone, F.lit(MASK)))

    masked = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(F.aggregate(longest_first, found, mask))
    return whole.withColumn("row", F.col("row").withField("text", masked)).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with its verdict. Values are shown by
    their first characters and a digest, so the report itself leaks nothing."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    scored = scan(documents.select("doc_id", "text", F.col("source").alias("path")))
    return scored.select("doc_id", "start", F.length("value").alias("length"),
                         F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("shown"),
                         F.sha2("value", 256).alias("value_sha256"), "score",
                         (F.col("score") >= SECRET).alias("is_secret"))
