"""Find the passages of benchmark items in documents, by a prefix-filtered set join. Only built-in functions run.

A *window* is a run of an item's words, or all of a short item. It is taken as the set of its *shingles*, each
with its offset. A stretch of a document contains the window if it has enough of these at the right offsets.

1. One pass over the texts, which are never shuffled, lists the places that hold any benchmark shingle.
2. A window that may miss m shingles must match one of any m + 1, so only its m + 1 rarest are joined.
3. Each match proposes where the window would start. The document must be long enough to hold it there.
4. For the window-sized stretches that remain, all shingles are compared by their very words.

Words are runs of ASCII letters and digits and of anything beyond ASCII, with A to Z in lower case.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    explode_outer,
    get,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from chattrail.llm.common.documents import select_keyed_docs, exclude_docs
from chattrail.operators.groups import join_groups
from chattrail.workspace import stored

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_SHINGLE_WORDS = 5
# Only 8-byte hashes are broadcast, so this many make a table of some tens of megabytes.
_MAX_BROADCAST_SHINGLES = 2_000_000


def _words(text: str) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    ).alias("words")


def _starts(size: str) -> Column:
    """The places, from 0, at which so many of the ``words`` can start; null if there are none."""
    last = array_size("words") - col(size)
    return when(last >= 0, sequence(lit(0), last))


def _shingle_at(start: str) -> Column:
    """The ``width`` words from a place on, as one text."""
    words = (
        when(col("width") > n, get("words", col(start) + n))
        for n in range(_SHINGLE_WORDS)
    )
    return concat_ws(" ", *words).alias("shingle")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct rows of ``item_id`` and one ``window`` of it, as one text."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        _words("text"),
    )
    starts = (
        items.where(array_size("words") > 0)
        .withColumn("size", least(array_size("words"), lit(window_words)))
        .withColumn("start", explode(_starts("size")))
    )
    window = array_join(F.slice("words", col("start") + 1, col("size")), " ")
    return stored(starts.select("item_id", window.alias("window")).distinct())


def _build_window_shingles(item_windows: DataFrame, containment: float) -> DataFrame:
    """Each ``shingle`` of each ``window`` with its ``offset``, the window's ``size`` and the shingles ``needed``."""
    if not 0 < containment <= 1:
        raise ValueError("containment must lie in (0, 1]")
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
    )
    size = array_size("words")
    share = lit(containment).cast("decimal(7, 6)")
    needed = ceil(share * (size - col("width") + 1))
    return stored(
        windows.withColumn("width", least(size, lit(_SHINGLE_WORDS)))
        .withColumn("offset", explode(_starts("width")))
        .select(
            "window",
            size.alias("size"),
            needed.alias("needed"),
            "width",
            "offset",
            _shingle_at("offset"),
        )
    )


def _find_shingle_positions(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Every ``place`` of a benchmark ``shingle`` in a row, and for each row one more that ``is_first``."""
    count, widths = shingles.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    widths = sorted(widths) or [_SHINGLE_WORDS]
    known = shingles.select(xxhash64("shingle").alias("known")).distinct()
    is_first = (col("width") == widths[0]) & (coalesce("place", lit(0)) == 0)
    is_known = isnotnull("known")
    return stored(
        select_keyed_docs(docs)
        .select("doc", "doc_id", _words("text"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("place", explode_outer(_starts("width")))
        .select(
            "*",
            coalesce(array_size("words"), lit(0)).cast("bigint").alias("n_words"),
            _shingle_at("place"),
        )
        .join(
            broadcast(known) if count <= _MAX_BROADCAST_SHINGLES else stored(known),
            xxhash64("shingle") == col("known"),
            "left",
        )
        .where(is_known | is_first)
        .select(
            "doc",
            "doc_id",
            "n_words",
            "place",
            when(is_known, col("shingle")),
            is_first,
        )
        .toDF("doc", "doc_id", "n_words", "place", "shingle", "is_first")
    )


def _matches(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """Rows of ``doc``, its ``n_words``, and the ``start`` and ``size`` of a stretch that contains ``window``."""
    places = places.dropna(subset="shingle")
    stretch = ["doc", "n_words", "start", "size", "window"]
    rarest_first = Window.partitionBy("window").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    prefixes = (
        shingles.join(places.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .where("rank <= (size - width + 1) - needed + 1")
    )
    candidates = (
        join_groups(places, prefixes, ["shingle"])
        .withColumn("start", col("place") - col("offset"))
        .where("start >= 0 AND start + size <= n_words")
        .select(*stretch)
        .distinct()
    )
    expected = candidates.join(shingles.drop("size"), "window").withColumn(
        "place", col("start") + col("offset")
    )
    agreeing = expected.join(places, ["doc", "place", "shingle"], "left_semi")
    return stored(
        agreeing.groupBy(*stretch, "needed")
        .count()
        .where("count >= needed")
        .select(*stretch)
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Per document with a match, the ``n_hit`` words inside any, and whether that makes it ``contaminated``."""
    hit = explode(sequence("start", col("start") + col("size") - 1))
    hits = (
        matches.withColumn("hit", hit)
        .groupBy("doc", "n_words")
        .agg(count_distinct("hit").alias("n_hit"))
    )
    return hits.selectExpr(
        "doc",
        "n_hit",
        f"100 * n_hit >= {CONTAMINATION_THRESHOLD_PERCENT} * n_words AS contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``items`` found in it, and ``contaminated``.

    A word is hit if it lies in a stretch that has the share ``containment`` of some window's shingles; 1 asks
    for the very same words. A document is contaminated from ``CONTAMINATED_PERCENT`` of its words on.

    A null text has no words, in either table, and matches nothing. Rows of ``benchmark`` with one ``item_id``
    are one item, and a null id is the empty string. Each document is judged alone and whole, whatever its id,
    and repeated rows stay repeated. Other columns are ignored. An empty benchmark leaves all clean.
    """
    item_windows = _build_item_windows(benchmark, window_words)
    shingles = _build_window_shingles(item_windows, containment)
    places = _find_shingle_positions(docs, shingles)
    matches = _matches(places, shingles)
    found = matches.select("doc", "window").join(item_windows, "window")
    items = found.groupBy("doc").agg(sort_array(collect_set("item_id")).alias("items"))
    return (
        places.where("is_first")
        .join(_aggregate_hits(matches).join(items, "doc"), "doc", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(contaminated, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """The rows, with all their columns, that ``find_contamination`` does not call contaminated."""
    shingles = _build_window_shingles(
        _build_item_windows(benchmark, window_words), containment
    )
    return exclude_docs(
        docs,
        stored(
            _aggregate_hits(_matches(_find_shingle_positions(docs, shingles), shingles))
            .where("contaminated")
            .select("doc")
        ),
    )
