"""Exact Jaccard self-join on word shingles, using the size-aware heavy-light method.

Prefix filtering reduces the Jaccard threshold to a small overlap constraint, the problem studied
by Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Small sets
enumerate fixed-size subsets of their prefix and use them as join keys. Large sets have too many
subsets, so they use an inverted index of single shingles. The boundary between small and large
is chosen to minimize total cost.

Posting lists are never expanded into pairs. Each list's minimum fingerprint is its `lead`, and
sets are grouped by their minimum lead, so near-duplicates end up in few groups. Each group is
split into bounded-size blocks, which are verified against each other and against smaller groups
that share a posting list. A pair of blocks to verify is called a tile.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from macroloom.llm.jaccard_prefixes import build_fingerprints_and_prefixes
from macroloom.llm.jaccard_tiles import verify_tiles
from macroloom.llm.rows import exclude_documents, deduplicate_documents
from macroloom.operators.components import connected_components
from macroloom.operators.joins import salted_join
from macroloom.storage import materialize

_SET_KEYS = ["fingerprint", "size"]
# Groups with at least this many blocks have enough tiles to justify a pre-clustering pass.
_LARGE_GROUP_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Document match criteria, plus tuning options that affect the plan but never the result."""

    width: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    # Sets with fewer shingles than this count as small. None selects the boundary by cost.
    boundary: int | None = None
    block_sets: int = 1024
    block_shingles: int = 400_000

    def __post_init__(self):
        if self.width < 1 or self.subset_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need a positive width and subset_size, and 0 < threshold <= 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and `key` per row.

    Each document is represented by its distinct ASCII-lowercased shingles; a text shorter than the
    shingle width forms one shingle. Two rows are linked if their Jaccard similarity is at least
    the threshold. `component_id` is the minimum ID in the row's connected component, including its
    own, and `is_first` marks the row with that ID.

    Counting links compares all pairs of blocks in a near-duplicate group. If `count_links` is
    false, `n_links` is null and sets that are already connected are not compared again, so a
    densely connected group takes linear time.

    Null, empty and blank texts have no shingles and no links. Duplicate rows link to each other
    like any identical texts. Null IDs sort last, so `component_id` is null only if every ID in the
    component is null.
    """
    fingerprints, prefixes = build_fingerprints_and_prefixes(
        docs, config.width, config.exact_threshold, config.subset_size
    )
    nonempty = fingerprints.filter(col("size") > 0).groupBy(*_SET_KEYS)
    sets = nonempty.agg(
        count("*").alias("copies"), F.min(_doc_id_sort_key()).alias("first")
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()), "sets")

    links = _find_links(
        deduplicate_documents(docs, fingerprints), sets, prefixes, config, count_links
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        sets.join(connected_components(links, "node", "root"), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    labelled = materialize(labelled, "labelled-sets")
    first_keys = labelled.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    set_results = salted_join(labelled, first_keys, ["component"]).select(
        *_SET_KEYS, "first_key", n_links
    )

    first_key = coalesce("first_key", "key")
    return salted_join(fingerprints, set_results, _SET_KEYS, "left").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        when(lit(count_links), coalesce("n_links", lit(0))).alias("n_links"),
        (first_key == col("key")).alias("is_first"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest ID in each connected component.

    Texts without words have no links and are all kept, apart from exact duplicate rows.
    """
    labelled = materialize(
        find_jaccard_components(docs, config, count_links=False), "components"
    )
    representatives = exclude_documents(docs, labelled.filter(~col("is_first")))
    return deduplicate_documents(representatives, labelled.filter("is_first"))


def choose_size_boundary(prefixes: DataFrame, config: SimilarityConfig) -> int:
    """Return the minimum-cost size boundary below which sets enumerate subsets.

    A subset costs one row. A posting costs one row plus the candidate groups in its posting list,
    which grow logarithmically with the list's length. A small set incurs both costs as long as it
    is big enough to match a large set.
    """
    n_subsets = lit(1.0)
    for i in range(config.subset_size):
        n_subsets *= greatest(F.size("prefix") - i, lit(0)) / (i + 1)
    size = col("size")
    posting_cost = col("n_listed") + col("log_lengths")
    posting_cutoff = _max_match_size(size, config) + 1
    events = array(
        struct((size + 1).alias("boundary"), n_subsets.alias("change")),
        struct(posting_cutoff.alias("boundary"), (-posting_cost).alias("change")),
    )
    deltas = (
        prefixes.select(inline(events))
        .groupBy("boundary")
        .agg(F.sum("change").alias("by"))
    )
    # The unpartitioned window stays small: one row per distinct size, regardless of set count.
    costs = deltas.withColumn("cost", F.sum("by").over(Window.orderBy("boundary")))
    best = costs.filter(col("cost") < 0).orderBy("cost", "boundary").first()
    return best.boundary if best else 0


def generate_signatures(
    prefixes: DataFrame, boundary: int, config: SimilarityConfig
) -> DataFrame:
    """Generate `fingerprint` and `signature` rows so that any two linked sets share a signature."""
    size = col("size")
    subsets = prefixes.filter(size < boundary).select(
        "fingerprint", "prefix", lit(0).cast("long").alias("signature")
    )
    for _ in range(config.subset_size):
        subsets = subsets.select(
            "*", posexplode("prefix").alias("at", "shingle")
        ).select(
            "fingerprint",
            F.slice("prefix", col("at") + 2, F.size("prefix")).alias("prefix"),
            xxhash64("signature", "shingle").alias("signature"),
        )
    may_match_large = _max_match_size(size, config) >= boundary
    may_share_no_subset = size <= _max_match_size(lit(config.subset_size - 1), config)
    postings = prefixes.filter(may_match_large | may_share_no_subset).select(
        "fingerprint", explode(F.slice("prefix", 1, col("n_listed"))).alias("signature")
    )
    return subsets.drop("prefix").unionByName(postings)


def _doc_id_sort_key() -> Column:
    return struct(col("key.doc_id").isNull().alias("no_id"), "key")


def _max_match_size(size: Column, config: SimilarityConfig) -> Column:
    """Return the maximum size of a set that can match a set of the given `size`."""
    threshold = config.exact_threshold
    return floor(size * threshold.denominator / threshold.numerator)


def _find_links(
    docs: DataFrame,
    sets: DataFrame,
    prefixes: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Verify all candidate tiles and return the materialized results."""
    collisions = _find_signature_collisions(prefixes, config)
    groups = collisions.groupBy("fingerprint").agg(F.min("lead").alias("group"))
    members = sets.join(groups, "fingerprint").select(
        *_SET_KEYS,
        "node",
        "copies",
        "first.key",
        "group",
        lit(False).alias("is_settled"),
    )
    members = _assign_blocks(members, config)

    if (
        count_links
        or members.filter(col("n_blocks") >= _LARGE_GROUP_THRESHOLD).isEmpty()
    ):
        return _verify_groups(docs, members, collisions, config)
    initial_links = _verify_and_materialize(
        docs, members, _build_large_group_tiles(members), config
    )
    members = _assign_blocks(
        _split_out_large_components(members, initial_links, config), config
    )
    return initial_links.unionByName(_verify_groups(docs, members, collisions, config))


def _verify_groups(
    docs: DataFrame, members: DataFrame, collisions: DataFrame, config: SimilarityConfig
) -> DataFrame:
    groups = members.groupBy("group", "n_blocks", "is_settled").agg(
        count("*").alias("n_sets"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    candidates = _find_cross_group_candidates(members, groups, collisions, config)
    return _verify_and_materialize(
        docs, members.unionByName(candidates), _build_tiles(groups, candidates), config
    )


def _find_signature_collisions(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each set's `fingerprint` with the `lead` of every signature it shares with another."""
    boundary = config.boundary
    if boundary is None:
        boundary = choose_size_boundary(prefixes, config)
    postings = generate_signatures(prefixes, boundary, config)
    shared_signatures = (
        postings.groupBy("signature")
        .agg(F.min("fingerprint").alias("lead"), F.max("fingerprint").alias("last"))
        .filter(col("lead") != col("last"))
    )
    collisions = salted_join(postings, shared_signatures.drop("last"), ["signature"])
    return materialize(collisions.select("lead", "fingerprint").distinct(), "meetings")


def _assign_blocks(
    members: DataFrame, config: SimilarityConfig, guests: bool = False
) -> DataFrame:
    """Hash-partition each group's rows into `n_blocks` blocks of bounded size.

    Set `guests` when the rows are cross-group candidates rather than the group's own members.
    """
    required_blocks = greatest(
        count("*") / config.block_sets, F.sum("size") / config.block_shingles
    )
    members = materialize(members.drop("n_blocks", "block"), "members")
    block_counts = members.groupBy("group").agg(ceil(required_blocks).alias("n_blocks"))
    index = pmod(xxhash64("fingerprint"), col("n_blocks"))
    assigned = salted_join(members, block_counts, ["group"]).withColumn(
        "block", _block_key(index, guests)
    )
    return materialize(assigned, "blocks")


def _block_key(index: Column, guests: bool = False) -> Column:
    return struct(
        "group", index.cast("long").alias("number"), lit(guests).alias("guests")
    )


def _find_cross_group_candidates(
    members: DataFrame,
    groups: DataFrame,
    collisions: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """For each group, find members of smaller groups that share a lead and pass the size filter.

    Candidates are packed into shared blocks, so many small groups around a large one cost it only
    one extra scan.
    """
    lead_groups = (
        collisions.join(members, "fingerprint").select("lead", "group").distinct()
    )
    group_stats = struct("n_sets", "group", "least", "most").alias("of")
    lead_groups = salted_join(lead_groups, groups, ["group"]).select(
        "lead", group_stats
    )
    lead_groups = materialize(lead_groups, "groups-by-lead")
    larger = col("host")
    smaller = col("guest")
    group_pairs = (
        lead_groups.toDF("lead", "host")
        .join(lead_groups.toDF("lead", "guest"), "lead")
        .filter(smaller < larger)
        .filter(larger.least <= _max_match_size(smaller.most, config))
        .filter(smaller.least <= _max_match_size(larger.most, config))
        .select(larger.group.alias("host"), smaller.group.alias("group"))
        .distinct()
    )
    candidates = (
        salted_join(members, group_pairs, ["group"])
        .withColumn("group", larger)
        .drop("host")
    )
    return _assign_blocks(candidates, config, guests=True)


def _build_tiles(groups: DataFrame, guests: DataFrame) -> DataFrame:
    """Pair each block with itself and its group's later blocks and candidate (`guests`) blocks."""

    def explode_range(start: Column | str, stop_col: str) -> Column:
        return explode(sequence(start, col(stop_col) - 1))

    candidate_counts = guests.select(
        "group", col("n_blocks").alias("n_guest_blocks")
    ).distinct()
    blocks = groups.join(candidate_counts, "group", "left").withColumn(
        "i", explode_range(lit(0), "n_blocks")
    )
    blocks = blocks.repartition("group", "i").withColumn("left", _block_key(col("i")))
    intra_group = blocks.filter("NOT is_settled AND n_sets > 1").withColumn(
        "j", explode_range("i", "n_blocks")
    )
    cross_group = blocks.withColumn("j", explode_range(lit(0), "n_guest_blocks"))
    return intra_group.select("left", _block_key(col("j")).alias("right")).union(
        cross_group.select("left", _block_key(col("j"), guests=True))
    )


def _build_large_group_tiles(members: DataFrame) -> DataFrame:
    """Pair every block of a large group with that group's first block."""
    large_group_members = members.filter(col("n_blocks") >= _LARGE_GROUP_THRESHOLD)
    first_block = _block_key(lit(0)).alias("left")
    return large_group_members.select(
        first_block, col("block").alias("right")
    ).distinct()


def _split_out_large_components(
    members: DataFrame, links: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Move each component larger than a block into its own group, with no intra-group tiles."""
    labelled = members.join(connected_components(links, "node", "root"), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    exceeds_block = (count("*") > config.block_sets) | (
        F.sum("size") > config.block_shingles
    )
    large_components = (
        labelled.groupBy("component")
        .agg(exceeds_block.alias("is_large"))
        .filter("is_large")
    )
    is_large = col("is_large").isNotNull()
    group = when(is_large, xxhash64("component")).otherwise(col("group"))
    flagged = salted_join(labelled, large_components, ["component"], "left")
    return flagged.withColumns({"group": group, "is_settled": is_large}).select(
        members.columns
    )


def _verify_and_materialize(
    docs: DataFrame, members: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    links = verify_tiles(docs, members, tiles, config.width, config.exact_threshold)
    return materialize(links, "tile-links")
