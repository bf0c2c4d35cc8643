"""Secret scan with corpus-wide ownership frequency.

Patterns find candidate credentials; how many repositories and owners hold each candidate
then tells examples that everyone copies from credentials that belong to one owner and
look live. Everything is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import written

#: Kind, pattern, group of the secret itself, its least length; in order of precedence.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings without a telling form: reported only where ownership marks them as live.
BARE = ("bare", r"[A-Za-z0-9+/_-]{32,}", 0, 32)


def _candidates(text: Column, order: int, pattern: str, group: int) -> Column:
    """Matches in order, each with the length of the text since the match before it."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    found = F.transform(
        parts,
        lambda part, i: F.struct(
            F.lit(order).alias("order"),
            i.alias("i"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.length(part["value"]).alias("value_length"),
            F.sha2(part["value"], 256).alias("hash"),
            (
                (F.length(part["value"]) >= 16)
                & part["value"].rlike("[0-9]")
                & part["value"].rlike("[A-Za-z]")
                & (F.size(F.array_distinct(F.split(part["value"], ""))) >= 8)
            ).alias("random"),
            (part["value"].rlike("[a-z]") & part["value"].rlike("[A-Z]")).alias("mixed"),
        ),
    )
    # The last part is the text after the last match.
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["length"].isNotNull()))


def scan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: Column | str = "source",
    widespread_owners: int = 3,
) -> DataFrame:
    """One row per document with every secret found, by start, as the array ``secrets``.

    Each has ``start`` and ``end`` (code points, end exclusive), ``kind``, the ``hash`` of
    its value, the numbers of ``owners`` and ``repositories`` that hold the value, and a
    ``verdict``: ``example`` for a value that ``widespread_owners`` or more hold, ``live``
    for a random-looking value of fewer, else ``weak``. Strings of the kind ``bare`` are
    listed only if live and outside other secrets. A null or empty text has none; documents
    without an owner count as one owner's; repeated rows each get their own row.
    """
    kinds = [*PATTERNS, BARE]
    body = F.col(text)
    found = [_candidates(body, i, pattern, group) for i, (_, pattern, group, _) in enumerate(kinds)]
    empty = F.array().cast("array<struct<order:int,i:int,gap:int,length:int,value_length:int,hash:string,random:boolean,mixed:boolean>>")
    held = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce((F.col(repository) if isinstance(repository, str) else repository).cast("string"), F.lit("")).alias("repository"),
        F.flatten(F.array(*[F.coalesce(x, empty) for x in found])).alias("parts"),
    )
    held = written(held, "secret-candidates")

    by_kind = Window.partitionBy("row", "order").orderBy("i")
    in_text = Window.partitionBy("row").orderBy("start", "order")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in kinds]), F.col("order") + 1)
    parts = (
        held.select("row", "doc_id", "owner", "repository", F.inline("parts"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind).cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .where((F.col("value_length") >= least) & ((F.col("order") < len(PATTERNS)) | (F.col("random") & F.col("mixed"))))
    )
    plain_end = F.when(F.col("order") < len(PATTERNS), F.col("end"))
    plain_start = F.when(F.col("order") < len(PATTERNS), F.col("start"))
    parts = (
        parts.withColumn("before", F.max(plain_end).over(in_text.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("after", F.min(plain_start).over(in_text.rowsBetween(1, Window.unboundedFollowing)))
        .where(
            (F.col("order") < len(PATTERNS))
            | ((F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end")))
        )
    )
    # Pre-aggregated by owner and repository, so a value copied everywhere stays small.
    ownership = (
        parts.groupBy("hash", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    # Read back from files, it leaves Spark free to split a value that many texts hold.
    ownership = written(ownership, "secret-owners")
    verdict = F.when(F.col("owners") >= widespread_owners, "example").when(F.col("random"), "live").otherwise("weak")
    kind = F.element_at(F.array(*[F.lit(name) for name, *_ in kinds]), F.col("order") + 1)
    judged = (
        parts.join(ownership, "hash")
        .withColumn("verdict", verdict)
        .where((F.col("order") < len(PATTERNS)) | (F.col("verdict") == "live"))
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "order", "end", kind.alias("kind"), "hash", "owners", "repositories", "verdict"))
            ).alias("secrets")
        )
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return held.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
