"""Landed snapshots: stamps, verdicts, vectors and the four silver columns.

The landing area can hold the same fetch more than once: exact repeats, the
same file landed again hours later, or another document landed under an old
name.  A fetch stamp is counted once, through its **first landing** (earliest
``landed_at``, then file name).  The readers give every landing an id of its
own, ``landing_id``, so that exact repeats can be told apart without comparing
payloads.  First landings come from a scan of names, times and ids alone.

Two ways keep the first landing:

* row outputs (vectors, verdicts, the archive) select the first landing's
  document before parsing, so each kept document is parsed once;
* aggregates parse every landing where it is read, aggregate per landing and
  keep the first landing's aggregates, so only small per-landing results
  travel through shuffles, never payload text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import payload as P
from skytally.functions import stamps
from skytally.operators.landing_marks import with_mark
from skytally.plans.workspace import checkpoint_root
from skytally.schemas import VECTOR_FIELDS, VECTOR_POSITION

#: What aggregates per landing are grouped by.
LANDING_KEY = ["ingested_at", "landing_id"]

_ACCESSORS = {
    "string": P.as_string,
    "bigint": P.as_long,
    "int": P.as_int,
    "double": P.as_double,
    "boolean": P.as_boolean,
    "array<int>": P.as_int_array,
}


def stamped(landed: DataFrame) -> DataFrame:
    """Landings whose file name carries a fetch stamp, with ``ingested_at``."""
    return landed.withColumn("ingested_at", stamps.ingested_at("source_file")).where(
        F.col("ingested_at").isNotNull()
    )


def identified(landed: DataFrame) -> DataFrame:
    """``landed`` with a ``landing_id``; rows that a reader did not number are written out once with one."""
    if "landing_id" in landed.columns:
        return landed
    checkpoint_root(landed.sparkSession)
    return landed.withColumn("landing_id", F.monotonically_increasing_id()).checkpoint()


def first_landings(landed: DataFrame) -> DataFrame:
    """One row per stamp: its first landing and how often the stamp landed.

    The scan skips payloads.
    """
    keys = stamped(landed.select("source_file", "landed_at", "landing_id"))
    first = keys.groupBy("ingested_at").agg(
        F.min(F.struct("landed_at", "source_file", "landing_id")).alias("first"), F.count(F.lit(1)).alias("landings")
    )
    return first.select("ingested_at", "first.*", "landings")


def judged(landed: DataFrame, element_type: str = "variant") -> DataFrame:
    """Every stamped landing with its parsed document ``doc`` and ``verdict``.

    One row per landing; repeated landings are not removed here.
    """
    doc = P.parse(F.col("payload"), element_type)
    return (
        stamped(landed)
        .withColumn("doc", doc)
        .withColumn("verdict", P.verdict(F.col("payload"), F.col("doc")))
    )


def first_landing_documents(landed: DataFrame, archived: DataFrame | None = None) -> DataFrame:
    """The landed rows of each stamp's first landing, one row per stamp, payload unparsed.

    Of the stamps that ``archived`` holds (rows with ``ingested_at, landed_at, source_file``),
    only landings earlier than the archived one are kept; without a
    ``landed_at``, none is.  Selecting before parsing means every kept document is parsed
    once and later landings are never parsed.  The choice reads names and
    times only, and payloads stay where they are read (see ``landing_marks``).
    """
    first = first_landings(landed)
    wanted, late = F.col("landing_id"), F.lit(False)
    if archived is not None:
        known = archived.groupBy("ingested_at").agg(F.min(F.struct("landed_at", "source_file")).alias("known"))
        first = first.join(known, "ingested_at", "left")
        late = F.col("known").isNotNull() & (F.col("known") <= F.struct("landed_at", "source_file"))
        wanted = F.when(~late, wanted)
    unsure = first.where((F.col("landings") > 1) | late).select("ingested_at", wanted.alias("wanted"))
    others = stamped(landed.select("source_file", "landing_id")).join(unsure, "ingested_at")
    marked = with_mark(landed, others.where(~F.col("landing_id").eqNullSafe(F.col("wanted"))), "_other")
    return stamped(marked).where(~F.col("_other")).drop("_other", "ingested_at")


def per_first_landing(per_landing: DataFrame, landed: DataFrame) -> DataFrame:
    """Of aggregates grouped by the landing key (and possibly more keys), those of first landings."""
    return per_landing.join(first_landings(landed).select(*LANDING_KEY), LANDING_KEY)


def rejected(source_file: Column, verdict: Column) -> Column:
    """An error naming a document that isn't usable and why; it stops the job that evaluates it."""
    return F.raise_error(F.concat(source_file, F.lit(": "), verdict))


def vectors(judged_landings: DataFrame, *more: str, strict: bool = False) -> DataFrame:
    """One row per state vector of every valid landing: its key, ``position``, ``vector`` and the columns named in ``more``.

    Landings that are not valid give no rows, or stop the job if ``strict``.  The verdict is tested inside the generator.  As a filter before it, Spark
    would push it below the parse and parse every payload again for it.
    """
    states = F.when(F.col("verdict") == P.VERDICT_OK, F.col("doc.states"))
    if strict:
        states = states.otherwise(rejected(F.col("source_file"), F.col("verdict")))
    exploded = judged_landings.select(*LANDING_KEY, *more, F.posexplode_outer(states).alias("position", "vector"))
    return exploded.where(F.col("position").isNotNull())


def field(name: str, vector: Column | str = "vector") -> Column:
    """One named, typed value of a variant vector; NULL for another JSON type."""
    vec = F.col(vector) if isinstance(vector, str) else vector
    i = VECTOR_POSITION[name]
    kind = VECTOR_FIELDS[i][1]
    return _ACCESSORS[kind](F.get(vec, i)).alias(name)


def decoded_fields(names: list[str] | None = None, vector: str = "vector") -> list[Column]:
    """Typed columns for the named vector positions (all 17 by default)."""
    wanted = names or [n for n, _ in VECTOR_FIELDS]
    return [field(n, vector) for n in wanted]


def snapshot_verdicts(landed: DataFrame, *more: str, strict: bool = False) -> DataFrame:
    """One row per stamp: the verdict of its first landing, vector count and widest vector, and the columns named in ``more``.

    If ``strict``, a snapshot that isn't valid stops the job that reads its verdict.
    """
    verdict = F.col("verdict")
    if strict:
        verdict = F.when(verdict == P.VERDICT_OK, verdict).otherwise(rejected(F.col("source_file"), verdict)).alias("verdict")
    return judged(first_landing_documents(landed)).select(
        *LANDING_KEY,
        *more,
        "source_file",
        verdict,
        P.n_vectors(F.col("payload"), F.col("doc")).cast("bigint").alias("n_vectors"),
        P.max_width(F.col("doc")).alias("max_width"),
    )


def decoded_vectors(landed: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Typed vectors of the valid first landings: ``ingested_at``, ``position`` and fields."""
    rows = vectors(judged(first_landing_documents(landed)))
    return rows.select("ingested_at", "position", *decoded_fields(names))


def text_vectors(landed: DataFrame) -> DataFrame:
    """Vectors of the valid first landings with every value as its JSON text."""
    rows = vectors(judged(first_landing_documents(landed), element_type="string"))
    return rows.select("ingested_at", "position", "vector")


def landing_vectors(landed: DataFrame, names: list[str], strict: bool = False) -> DataFrame:
    """Typed vectors of every valid landing, repeats included, with the landing key.

    Feed this to a per-landing aggregation followed by ``per_first_landing``.
    """
    return vectors(judged(landed), strict=strict).select(*LANDING_KEY, "position", *decoded_fields(names))
