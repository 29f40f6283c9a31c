"""Cluster fallback inputs (texts the bot did not understand) by meaning to reveal missing menu options.

Each text is normalized to a *phrase* by removing stop words. Each phrase is then linked to a more
frequent one that is equivalent after synonym replacement or, failing that, has the highest trigram
similarity. The connected components form the topics, so their number is not set in advance. The
similarity search is exact: it prunes only pairs that cannot reach the threshold. Its cost, though not its
output, is quadratic in the number of distinct phrases that share one of their rarer trigrams, and is
distributed over tiles of bounded size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    xxhash64,
)

from chattrail.functions.text import digest, normalise_and_strip_accents
from chattrail.models.text_features import extract_char_trigrams
from chattrail.operators.graphs import connected_components
from chattrail.operators.groups import join_groups, with_group_total
from chattrail.workspace import stored

# Spanish stop words and pleasantries that carry no user intent.
FILLER_WORDS = (
    "hola",
    "alo",
    "buenas",
    "buenos",
    "dias",
    "tardes",
    "noches",
    "gracias",
    "por",
    "favor",
    "urgente",
    "quiero",
    "quisiera",
    "necesito",
    "gustaria",
    "hablar",
    "a",
    "al",
    "con",
    "de",
    "del",
    "el",
    "la",
    "las",
    "los",
    "me",
    "mi",
    "un",
    "una",
    "y",
)
# Words that users of a service bot treat as interchangeable.
SYNONYMS = {
    "asesor": ("asesora", "agente", "persona", "humano", "operador", "alguien"),
    "hola": ("alo", "buenas", "buenos", "dias", "tardes", "noches", "saludos"),
    "menu": ("volver", "regresar", "atras", "inicio", "opciones"),
    "ok": ("listo", "vale", "bueno", "dale", "👍"),
    "factura": ("recibo", "cobro"),
    "pagar": ("pago", "abonar", "abono"),
}

# Approximate number of phrases on each side of a tile of pairwise comparisons.
_TILE_SIDE = 500
# Close matches are far cheaper to find, so these thresholds are tried first. They do not affect the result.
_EARLY_SIMILARITY_THRESHOLDS = (0.9, 0.75)


def _normalize_phrase(text: Column) -> Column:
    """Normalize a text, mask its numbers and remove stop words, unless it contains only stop words."""
    words = regexp_extract_all(
        regexp_replace(normalise_and_strip_accents(text), r"\d+", "0"),
        lit(r"\p{L}+|0|\p{So}"),
        0,
    )
    return coalesce(
        nullif(array_join(array_except(words, lit(list(FILLER_WORDS))), " "), lit("")),
        array_join(words, " "),
    )


def _build_canonical_word_set(
    phrase: Column, synonyms: Mapping[str, Sequence[str]]
) -> Column:
    """Replace synonyms with their canonical word and return the sorted, distinct words as one string."""
    for canonical, variants in synonyms.items():
        phrase = regexp_replace(
            phrase, rf"(?<!\S)(?:{'|'.join(variants)})(?!\S)", canonical
        )
    return array_join(sort_array(array_distinct(split(phrase, " "))), " ")


def _dice_similarity(overlap: Column, size: Column, other_size: Column) -> Column:
    return try_divide(2 * overlap, size + other_size)


def _rank_phrases_and_trigrams(phrases: DataFrame) -> DataFrame:
    """Return each phrase's ``rank`` (higher is more frequent) and its trigrams (``triples``), rarest first."""
    exploded = phrases.select("node", "weight", explode("triples").alias("triple"))
    sorted_trigrams = sort_array(collect_list(struct("holders", "triple")))["triple"]
    phrase_trigrams = (
        with_group_total(exploded, ["triple"], lit(1), "holders")
        .groupBy("node", "weight")
        .agg(sorted_trigrams.alias("triples"))
    )
    return phrase_trigrams.select(
        "node", struct("weight", "node").alias("rank"), "triples"
    )


def _build_prefix_index(
    ranked_phrases: DataFrame, threshold: float, side: str
) -> DataFrame:
    """Index each phrase, as a struct named ``side``, by its prefix trigrams.

    The prefix holds every trigram that could be the rarest one shared with a phrase whose similarity
    reaches ``threshold``. ``rest`` counts the trigrams from that one on, an upper bound on the overlap.
    """
    size, remaining = F.size("triples"), col("rest")
    exploded = ranked_phrases.select(
        "*", posexplode("triples").alias("place", "triple")
    )
    prefixes = exploded.withColumn("rest", size - col("place")).where(
        _dice_similarity(remaining, size, remaining) >= threshold
    )
    return prefixes.select("triple", struct("rank", "triples", "rest").alias(side))


def _generate_candidate_pairs(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair every ``src`` with every ``dst`` that has the same ``triple``.

    The rows of a frequent trigram are split into slices, and each pair of slices is joined as a separate tile.
    """
    src_slices, dst_slices = (
        df.groupBy("triple").agg(ceil(count("*") / _TILE_SIDE).alias(f"{side}_slices"))
        for df, side in ((sources, "src"), (targets, "dst"))
    )
    slice_counts = src_slices.join(dst_slices, "triple")
    tile_keys = ["triple", "src_slice", "dst_slice"]
    # A small input expands into many pairs, so Spark must not choose the partition count from the input size.
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_sources, tiled_targets = (
        join_groups(df, slice_counts, ["triple"])
        .withColumn(
            f"{side}_slice", pmod(xxhash64(f"{side}.rank"), col(f"{side}_slices"))
        )
        .withColumn(
            f"{other_side}_slice",
            explode(sequence(lit(0), col(f"{other_side}_slices") - 1)),
        )
        .select(*tile_keys, side)
        .repartition(num_partitions, *tile_keys)
        for df, side, other_side in ((sources, "src", "dst"), (targets, "dst", "src"))
    )
    return tiled_sources.join(tiled_targets.hint("merge"), tile_keys)


def _find_nearest_phrases(
    queries: DataFrame, ranked_phrases: DataFrame, threshold: float
) -> DataFrame:
    """Link each query phrase to the most similar higher-ranked phrase, if the similarity reaches ``threshold``."""
    sizes = F.size("src.triples"), F.size("dst.triples")
    pairs = _generate_candidate_pairs(
        _build_prefix_index(queries, threshold, "src"),
        _build_prefix_index(ranked_phrases, threshold, "dst"),
    ).where(
        (_dice_similarity(least("src.rest", "dst.rest"), *sizes) >= threshold)
        & (col("src.rank") < col("dst.rank"))
    )
    similarity = _dice_similarity(
        F.size(array_intersect("src.triples", "dst.triples")), *sizes
    )
    scored = pairs.select(col("src.rank.node"), col("dst.rank.node"), similarity).toDF(
        "src", "dst", "likeness"
    )
    matches = scored.where(col("likeness") >= threshold)
    return matches.groupBy("src").agg(
        max_by("dst", struct("likeness", "dst")).alias("dst")
    )


def _link_similar_phrases(phrases: DataFrame, min_likeness: float) -> DataFrame:
    """Link each phrase to the most frequent one with the same canonical word set (``gist``).

    Phrases left without a link fall back to the more frequent phrase with the highest trigram similarity.
    """
    representatives = phrases.groupBy("gist").agg(
        F.max(struct("weight", "node"))["node"].alias("dst")
    )
    links = stored(
        join_groups(phrases, representatives, ["gist"])
        .selectExpr("node AS src", "dst")
        .where("src != dst")
    )
    ranked_phrases = stored(_rank_phrases_and_trigrams(phrases))
    for threshold in (
        *(t for t in _EARLY_SIMILARITY_THRESHOLDS if t > min_likeness),
        min_likeness,
    ):
        unmatched = ranked_phrases.join(
            links.selectExpr("src AS node"), "node", "left_anti"
        )
        links = links.union(
            stored(_find_nearest_phrases(unmatched, ranked_phrases, threshold))
        )
    return links


def _get_top_value_by_fallbacks(df: DataFrame, value_col: str) -> DataFrame:
    """Return each group's value with the most fallbacks, along with the group's total fallback count."""
    counts = df.groupBy("group_name", value_col).agg(count("*").alias("fallbacks"))
    top_value = min_by(value_col, struct(-col("fallbacks"), value_col))
    return counts.groupBy("group_name").agg(
        top_value.alias("most"), F.sum("fallbacks").alias("total")
    )


def discover_topics(
    inputs: DataFrame,
    synonyms: Mapping[str, Sequence[str]] = SYNONYMS,
    min_likeness: float = 0.5,
) -> DataFrame:
    """Return each fallback ``input_text`` with its counts and its ``topic``.

    A topic is named after its most frequent text, and ``topic_block`` is the menu where it causes the most fallbacks.
    """
    inputs = stored(
        inputs.withColumn("phrase", _normalize_phrase(col("input_text"))).withColumn(
            "node", digest(col("phrase"))
        )
    )
    phrase = col("phrase")
    phrase_counts = inputs.groupBy("node", "phrase").agg(count("*").alias("weight"))
    phrases = stored(
        phrase_counts.withColumns(
            {
                "gist": _build_canonical_word_set(phrase, synonyms),
                "triples": array_distinct(extract_char_trigrams(phrase)),
            }
        )
    )
    clustered = inputs.join(
        stored(
            connected_components(
                phrases.select("node"), _link_similar_phrases(phrases, min_likeness)
            )
        ),
        "node",
    )
    topic_names = _get_top_value_by_fallbacks(clustered, "input_text").toDF(
        "group_name", "topic", "topic_fallbacks"
    )
    topic_blocks = _get_top_value_by_fallbacks(clustered, "block").selectExpr(
        "group_name", "most AS topic_block"
    )
    text_counts = clustered.groupBy("group_name", "input_text").agg(
        count("*").alias("fallbacks"), countDistinct("case_id").alias("cases")
    )
    texts_with_topics = join_groups(
        text_counts, topic_names.join(topic_blocks, "group_name"), ["group_name"]
    )
    return texts_with_topics.select(
        "topic", "topic_block", "topic_fallbacks", "input_text", "fallbacks", "cases"
    )
