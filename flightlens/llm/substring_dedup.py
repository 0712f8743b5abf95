"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute the compact windows of each text under several hash functions.
2. Match each window to the earliest window with the same min-hash, so a passage shared by a million
   documents produces a million matches rather than all pairs.
3. Use an interval join to keep matches that overlap matches under enough other hash functions.
4. Extract the text spans on both sides of each candidate match and compare them exactly.
5. The earliest window for a min-hash may belong to a fragment or a less similar variant of the
   passage, so compare unmatched passages with all distinct earlier passages that share enough
   min-hashes. For large buckets, such as those caused by boilerplate, an exact prefix filter on the
   rarest tokens first prunes passages that cannot match or that an earlier one can represent.
   Compare the rest in tiles of bounded size.
6. Group passages whose min-hashes all recur but that have no exact source by their full content,
   so no exact duplicate is missed.

Work is partitioned by text *segment*, so neither long texts nor common passages cause task skew.

Chance min-hash collisions increase with corpus size, so candidate spans grow faster than the
corpus. To keep temporary disk usage proportional, spans are sliced on demand from shared word
blocks, large shuffles are split into passes based on their measured size, and intermediate results
are deleted once they are no longer needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.arrays import (
    sizes_to_bounds,
    is_in,
    concat_ranges,
    find_run_bounds,
    splitmix64,
    to_list_array,
)
from flightlens.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    map_chunks,
    rebatch_by_group,
)
from flightlens.llm.compact_windows import WINDOWS_SCHEMA, PassageConfig, SpanIndex
from flightlens.llm.passes import Store, run_in_passes, pass_count, assign_pass
from flightlens.llm.text import TokenizedBatch, rolling_hashes
from flightlens.operators.distribution import (
    broadcast_if_small,
    fits_broadcast,
    union_all,
)
from flightlens.scratch import intermediates, materialize

# A segment contains the passages starting within this many words. Source spans are aligned to a
# coarse grid so that many copies of a passage request the same few spans.
_SEGMENT_WORDS = 128
_GRID_WORDS = 32

# A block contains the words of all spans starting within this many words of a text.
_BLOCK_WORDS = 1_024

# Each pass shuffles roughly this fraction of the total text bytes. Small corpora are not split.
_PASS_SHARE = 0.4
MIN_PASS_BYTES = 128 << 20

# Shuffle file sizes of a word hash, a signature entry and a row of a few numeric columns.
_WORD_BYTES = 4
_SIGNATURE_BYTES = 12
_ROW_BYTES = 24

# Each tile compares roughly this many segments against the same number of earlier segments.
TILE_SEGMENTS = 1_024

# Signature buckets larger than this are prefix-filtered on their segments' rarest tokens.
SMALL_BUCKET_SIZE = 32

_SEGMENT_KEY = ["doc_id", "segment"]
_POSTINGS_SCHEMA = "doc_id bigint, segment int, token bigint, own_fewest int"
_PREFIXES_SCHEMA = (
    "doc_id bigint, segment int, signature bigint, variant bigint, is_open boolean"
)
_SPANS_TYPE = "array<struct<start: int, end: int, source_id: bigint>>"
_MATCH_RESULTS_SCHEMA = (
    f"doc_id bigint, segment int, spans {_SPANS_TYPE}, "
    "unsettled array<struct<start: int, fingerprint: bigint, is_matched: boolean>>, "
    "digest bigint, unmatched binary, "
    "signatures array<struct<signature: bigint, is_open: boolean>>"
)


def remove_duplicate_passages(
    documents: DataFrame,
    shape: PassageConfig = PassageConfig(),
    hashes: int = 5,
    votes: int = 2,
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a smaller id.

    Adds two columns. ``removed`` lists the removed spans, each with a ``start`` and exclusive
    ``end`` in code points of the original text and the ``source_id`` of a document containing the
    passage. ``is_source`` flags documents that are the source of a removed passage. Spans start and
    end on words present in the source. Matching ignores case and punctuation, and duplicates within
    a single text are kept.

    Every removed passage is verified. Exact duplicates are always found. A near duplicate is found
    if it shares ``votes`` of its ``hashes`` min-hashes with any earlier passage that it matches.

    All rows are preserved, as are all columns whose names do not clash with the new ones. Null,
    empty and short texts are unchanged, and duplicate rows get the same result. Rows whose id is
    null or maps to multiple texts are ambiguous and are excluded from matching.
    """
    if not 1 <= votes <= hashes:
        raise ValueError("votes must be between 1 and the number of hashes")
    spark = documents.sparkSession
    texts = _filter_unambiguous_ids(documents)
    text_bytes = _collect_sum(texts, F.octet_length("text"))
    pass_bytes = max(int(text_bytes * _PASS_SHARE) + 1, MIN_PASS_BYTES)
    with intermediates(spark) as store:
        with intermediates(spark) as store_blocks:
            with intermediates(spark) as store_segments:
                segments = _find_candidate_segments(
                    texts, shape, hashes, votes, pass_bytes, store_segments
                )
                requests = _build_span_requests(segments, shape)
                # Words are shuffled twice: once in their block, then as a span to the segment.
                passes = pass_count(
                    2 * _WORD_BYTES * _collect_sum(requests, F.col("size")), pass_bytes
                )
                requests = requests.withColumn("pass", assign_pass(["doc_id"], passes))
                blocks = _build_word_blocks(
                    texts, requests, pass_count(text_bytes, pass_bytes), store_blocks
                )
                match_results = _verify_candidates(
                    segments, blocks, shape, votes, passes, store
                )
            tiled_segments = _with_tile_assignments(
                match_results, blocks, shape, pass_bytes, store
            )
        passes = pass_count(
            _collect_sum(tiled_segments, F.size("places"))
            * _segment_span_size(shape)
            * _WORD_BYTES,
            pass_bytes,
        )
        tiles = (
            _explode_tiles(tiled_segments, pass_index, passes)
            for pass_index in range(passes)
        )
        tile_spans = union_all(
            store(_search(pass_tiles, shape)) for pass_tiles in tiles
        )
        verified = match_results.select("doc_id", "spans").union(tile_spans)
        verified = verified.select("doc_id", F.explode("spans").alias("span"))
        spans = store(
            verified.unionByName(_find_exact_match_spans(match_results, shape, store))
        )
        sources = spans.select(F.col("span.source_id").alias("doc_id")).distinct()
        removals = materialize(
            spans.unionByName(sources, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.collect_set("span").alias("spans"),
                F.bool_or(F.isnull("span")).alias("gives"),
            )
            .select(F.struct("*").alias("removed"))
        )

    # Use a hash join: a sort-merge join would sort the texts and spill a second copy.
    removals = removals.hint(
        "broadcast" if fits_broadcast(removals) else "shuffle_hash"
    )
    joined = documents.drop("removed").join(
        removals, F.col("doc_id") == F.col("removed.doc_id"), "left"
    )
    joined = joined.withColumn("is_source", F.col("removed.gives").eqNullSafe(True))
    return with_arrow_columns(
        joined,
        _remove_spans,
        f"text string, removed {_SPANS_TYPE}",
        ["text", "removed.spans"],
    )


def _filter_unambiguous_ids(documents: DataFrame) -> DataFrame:
    """Return ``text`` and ``doc_id`` for rows whose id maps to exactly one text."""
    texts = documents.select("text", F.col("doc_id").cast("bigint"))
    digest = F.xxhash64("text")
    versions = texts.groupBy("doc_id").agg(
        (F.min(digest) < F.max(digest)).alias("differ")
    )
    ambiguous_ids = broadcast_if_small(versions.filter("differ").select("doc_id"))
    return (
        texts.dropna()
        .join(ambiguous_ids, "doc_id", "left_anti")
        .select("text", "doc_id")
    )


def _collect_sum(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _find_candidate_segments(
    texts: DataFrame,
    shape: PassageConfig,
    hashes: int,
    votes: int,
    pass_bytes: int,
    store: Store,
) -> DataFrame:
    """Find segments that may contain duplicate passages. See ``_candidates`` for the output."""
    with intermediates(texts.sparkSession) as store_matches:
        with intermediates(texts.sparkSession) as store_windows:
            windows = map_chunks(
                texts, partial(shape.windows, hashes=hashes), WINDOWS_SCHEMA
            )
            windows = store_windows(windows)
            passes = pass_count(windows.count() * _ROW_BYTES, pass_bytes)
            step = partial(_matches, store=store_windows)
            matches = run_in_passes(step, [windows], ["key"], passes, store_matches)
        passes = pass_count(matches.count() * _ROW_BYTES, pass_bytes)
        step = partial(_candidates, shape=shape, hashes=hashes, votes=votes)
        return run_in_passes(step, [matches], ["doc_id"], passes, store)


def _matches(windows: DataFrame, store: Store) -> DataFrame:
    """Match windows to the earliest with the same min-hash, adding ``source`` and ``shift``."""
    earliest = (
        windows.filter("is_earliest")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("source"),
            F.min_by("centre", "doc_id").alias("source_centre"),
            F.count("*").alias("documents"),
        )
        .filter("documents > 1")
    )
    return (
        windows.drop("is_earliest")
        .join(store(earliest.drop("documents")), "key")
        .select("doc_id", "first", "last", "centre", "source", _source_offset())
        .filter("source != doc_id OR shift != 0")
    )


def _source_offset() -> Column:
    """Return the word offset from a passage's position to its position in the source."""
    return (F.col("source_centre") - F.col("centre")).alias("shift")


def _source_span(shape: PassageConfig) -> Column:
    """Return the ``source`` and ``start`` of the padded source span aligned with a segment."""
    aligned = F.col("segment") + F.col("shift") - shape.tokens
    start = F.greatest(aligned - F.pmod(aligned, _GRID_WORDS), F.lit(0))
    return F.struct("source", start.alias("start")).alias("stretch")


def _candidates(
    matches: DataFrame, shape: PassageConfig, hashes: int, votes: int
) -> DataFrame:
    """Return each segment's source spans to compare (``sources``) and possible exact duplicates.

    A sweep line over the match endpoints finds intervals of start positions with a constant match
    count. ``suspects`` holds the intervals that match under every hash function, and ``offers``
    holds the matches with enough votes.
    """
    first_segment = F.col("first") - F.col("first") % _SEGMENT_WORDS
    segments = F.sequence(first_segment, "last", F.lit(_SEGMENT_WORDS))
    clipped_matches = (
        matches.withColumn("segment", F.explode(segments))
        .withColumn("first", F.greatest("first", "segment"))
        .withColumn(
            "stop", F.least(F.col("last") + 1, F.col("segment") + _SEGMENT_WORDS)
        )
    )
    sweep_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("since")
    intervals = (
        clipped_matches.repartition(*_SEGMENT_KEY)
        .selectExpr(*_SEGMENT_KEY, "stack(2, first, 1, stop, -1) AS (since, step)")
        .select(
            *_SEGMENT_KEY,
            "since",
            F.lead("since").over(sweep_window).alias("until"),
            F.sum("step").over(sweep_window).alias("depth"),
        )
        .filter((F.col("since") < F.col("until")) & (F.col("depth") >= votes))
        .groupBy(*_SEGMENT_KEY)
        .agg(F.collect_list(F.struct("since", "until", "depth")).alias("intervals"))
    )
    match = F.struct("first", "stop", "centre", "shift", _source_span(shape))
    segment_matches = (
        clipped_matches.repartition(*_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.collect_set(match).alias("offers"))
    )

    def has_enough_votes(candidate: Column) -> Column:
        return F.exists(
            "intervals",
            lambda i: (i.since < candidate.stop) & (candidate.first < i.until),
        )

    source_spans = F.array_distinct("offers.stretch")
    candidates = intervals.join(segment_matches, _SEGMENT_KEY).withColumn(
        "offers", F.filter("offers", has_enough_votes)
    )
    return candidates.select(
        *_SEGMENT_KEY,
        F.filter(source_spans, lambda span: span.source != F.col("doc_id")).alias(
            "sources"
        ),
        F.filter("intervals", lambda interval: interval.depth >= hashes).alias(
            "suspects"
        ),
        "offers",
    )


def _segment_span_size(shape: PassageConfig) -> int:
    """Return the number of words covered by a segment's passages."""
    return _SEGMENT_WORDS + shape.words - 1


def _segment_span(shape: PassageConfig) -> list[str]:
    return [
        "doc_id AS source",
        "segment AS start",
        f"{_segment_span_size(shape)} AS size",
    ]


def _build_span_requests(segments: DataFrame, shape: PassageConfig) -> DataFrame:
    """Return ``source``, ``start`` and ``size`` for each segment's own span and source spans."""
    source_size = _segment_span_size(shape) + _GRID_WORDS + 2 * shape.tokens
    source_requests = segments.select(
        *_SEGMENT_KEY, F.inline("sources"), F.lit(source_size).alias("size")
    )
    return segments.selectExpr(*_SEGMENT_KEY, *_segment_span(shape)).unionByName(
        source_requests
    )


def _block_index(start: str) -> Column:
    return F.expr(f"{start} div {_BLOCK_WORDS} AS block")


def _build_word_blocks(
    texts: DataFrame, requests: DataFrame, passes: int, store: Store
) -> DataFrame:
    """Build blocks of the requested ``words``, each starting at word offset ``origin``.

    ``read_by`` lists the passes that read the block.
    """

    def extract_blocks(texts: DataFrame, doc_extents: DataFrame) -> DataFrame:
        requested = texts.join(doc_extents.hint("shuffle_hash"), "doc_id")
        schema = "source bigint, origin int, read_by array<int>, words binary"
        return map_chunks(
            requested.select("text", "doc_id", "extents"), _pack_blocks, schema
        )

    extents = requests.groupBy(
        F.col("source").alias("doc_id"), _block_index("start")
    ).agg(
        F.min("start").alias("origin"),
        F.max(F.col("start") + F.col("size")).alias("stop"),
        F.collect_set("pass").alias("read_by"),
    )
    extent = F.struct("origin", "stop", "read_by")
    doc_extents = extents.groupBy("doc_id").agg(F.collect_list(extent).alias("extents"))
    with intermediates(texts.sparkSession) as store_extents:
        blocks = run_in_passes(
            extract_blocks,
            [texts, store_extents(doc_extents)],
            ["doc_id"],
            passes,
            store,
        )
    return blocks.select("*", _block_index("origin"))


def _with_words(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``words`` of the span given by each row's ``source``, ``start`` and ``size``."""
    words_expr = f"substring(words, (start - origin) * {_WORD_BYTES} + 1, size * {_WORD_BYTES}) AS words"
    joined = requests.select("*", _block_index("start")).join(
        blocks, ["source", "block"]
    )
    return joined.selectExpr(*requests.columns, words_expr)


def _verify_candidates(
    segments: DataFrame,
    blocks: DataFrame,
    shape: PassageConfig,
    votes: int,
    passes: int,
    store: Store,
) -> DataFrame:
    """Join each segment's words with those of its candidate sources and compare them."""
    is_same_doc = F.col("source") == F.col("doc_id")
    segment_words = F.first(F.when(is_same_doc, F.col("words")), ignorenulls=True)
    source_spans = F.sort_array(
        F.collect_list(F.when(~is_same_doc, F.struct("source", "start", "words")))
    )

    def verify_pass(number: int) -> DataFrame:
        pass_segments = segments.filter(assign_pass(["doc_id"], passes) == number)
        span_words = (
            _with_words(
                _build_span_requests(pass_segments, shape),
                blocks.filter(F.array_contains("read_by", number)),
            )
            .repartition(*_SEGMENT_KEY)
            .groupBy(*_SEGMENT_KEY)
            .agg(segment_words.alias("words"), source_spans.alias("sources"))
        )
        joined = pass_segments.drop("sources").join(span_words, _SEGMENT_KEY)
        joined = joined.select("words", *_SEGMENT_KEY, "sources", "suspects", "offers")
        return store(
            map_chunks(
                joined, partial(_compare_segments, shape, votes), _MATCH_RESULTS_SCHEMA
            )
        )

    return union_all(map(verify_pass, range(passes)))


def _with_tile_assignments(
    match_results: DataFrame,
    blocks: DataFrame,
    shape: PassageConfig,
    pass_bytes: int,
    store: Store,
) -> DataFrame:
    """Return each segment's tile assignments (``places``), ``words`` and ``unmatched`` flags."""
    is_large_bucket = F.col("crowd") > SMALL_BUCKET_SIZE

    def load_members(
        memberships: DataFrame, match_results: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        members = memberships.groupBy(*_SEGMENT_KEY).agg(
            F.bool_or(is_large_bucket).alias("is_crowded")
        )
        output_columns = [*members.columns, "unmatched"]
        requests = members.join(match_results, _SEGMENT_KEY).selectExpr(
            *output_columns, *_segment_span(shape)
        )
        return _with_words(requests, blocks.drop("doc_id")).select(
            "words", *output_columns
        )

    def attach_tiles(assignments: DataFrame, members: DataFrame) -> DataFrame:
        segment_tiles = F.collect_list(F.struct("tile", "asks")).alias("places")
        return (
            assignments.groupBy(*_SEGMENT_KEY)
            .agg(segment_tiles)
            .join(members, _SEGMENT_KEY)
        )

    with intermediates(match_results.sparkSession) as store_memberships:
        memberships = _build_bucket_memberships(
            match_results, pass_bytes, store_memberships
        )
        tables = [
            memberships,
            match_results,
            blocks.withColumn("doc_id", F.col("source")),
        ]
        passes = pass_count(_collect_sum(blocks, F.octet_length("words")), pass_bytes)
        members = run_in_passes(
            load_members, tables, ["doc_id"], passes, store_memberships
        )
        if not (large_bucket_members := members.filter("is_crowded")).isEmpty():
            prefix_memberships = _build_prefix_memberships(
                large_bucket_members, shape, pass_bytes, store_memberships
            )
            memberships = memberships.filter(~is_large_bucket).unionByName(
                prefix_memberships
            )
        assignments = store_memberships(_assign_tiles(memberships, store_memberships))
        passes = pass_count(_collect_sum(members, F.octet_length("words")), pass_bytes)
        return run_in_passes(
            attach_tiles, [assignments, members], ["doc_id"], passes, store
        )


def _build_bucket_memberships(
    match_results: DataFrame, pass_bytes: int, store: Store
) -> DataFrame:
    """Assign segments to signature buckets as queries (``asks``) or sources (``holds``).

    Segments identical to one in an earlier text are skipped: they are removed as exact duplicates
    and are redundant as sources.
    """

    def explode_signatures(match_results: DataFrame, originals: DataFrame) -> DataFrame:
        deduplicated = match_results.join(originals, ["digest", "doc_id"])
        return deduplicated.select(*_SEGMENT_KEY, F.inline("signatures"))

    with intermediates(match_results.sparkSession) as store_signatures:
        originals = store_signatures(
            match_results.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        passes = pass_count(
            _collect_sum(match_results, F.size("signatures")) * _SIGNATURE_BYTES,
            pass_bytes,
        )
        signatures = run_in_passes(
            explode_signatures,
            [match_results, originals],
            ["doc_id"],
            passes,
            store_signatures,
        )
        return _assign_signature_roles(
            signatures.withColumn("is_offered", F.lit(True)), pass_bytes, store
        )


def _build_prefix_memberships(
    members: DataFrame, shape: PassageConfig, pass_bytes: int, store: Store
) -> DataFrame:
    """Assign buckets so each unmatched passage shares one with its earliest matching member.

    The signatures are the passages' ``prefixes``, so boilerplate that is too short to match
    produces none. Only the earliest segment with each variant is used as a source.
    """

    def compute_prefixes(postings: DataFrame, members: DataFrame) -> DataFrame:
        ranked_tokens = F.sort_array(
            F.collect_list(F.struct("uses", "token", "fewest")), asc=False
        )
        candidates = (
            postings.repartition(*_SEGMENT_KEY)
            .groupBy(*_SEGMENT_KEY, "own_fewest")
            .agg(ranked_tokens.alias("recurring"))
            .filter(F.size("recurring") >= F.col("own_fewest") * shape.threshold - 1e-9)
            .join(members, _SEGMENT_KEY)
            .select("words", *_SEGMENT_KEY, "unmatched", "recurring")
        )
        return map_chunks(candidates, partial(_build_prefixes, shape), _PREFIXES_SCHEMA)

    def deduplicate_sources(signatures: DataFrame) -> DataFrame:
        earliest = signatures.groupBy("signature", "variant").agg(
            F.min(F.struct(*_SEGMENT_KEY)).alias("at")
        )
        sources = earliest.selectExpr(
            "at.*", "signature", "false AS is_open", "true AS is_offered"
        )
        queries = (
            signatures.filter("is_open")
            .drop("variant")
            .withColumn("is_offered", F.lit(False))
        )
        return sources.unionByName(queries)

    with intermediates(members.sparkSession) as store_signatures:
        with intermediates(members.sparkSession) as store_postings:
            postings = _find_shared_tokens(members, shape, pass_bytes, store_postings)
            passes = pass_count(postings.count() * _ROW_BYTES, pass_bytes)
            signatures = run_in_passes(
                compute_prefixes,
                [postings, members],
                ["doc_id"],
                passes,
                store_signatures,
            )
        passes = pass_count(signatures.count() * _ROW_BYTES, pass_bytes)
        deduplicated = run_in_passes(
            deduplicate_sources, [signatures], ["signature"], passes, store_signatures
        )
        return _assign_signature_roles(deduplicated, pass_bytes, store)


def _find_shared_tokens(
    members: DataFrame, shape: PassageConfig, pass_bytes: int, store: Store
) -> DataFrame:
    """Return postings for tokens found in multiple texts, adding ``uses`` and ``fewest``."""
    passes = pass_count(
        members.count() * _segment_span_size(shape) * _ROW_BYTES, pass_bytes
    )

    def count_tokens(number: int) -> DataFrame:
        build_pass_postings = partial(_build_postings, shape, number, passes)
        postings = map_chunks(
            members.select("words", *_SEGMENT_KEY),
            build_pass_postings,
            _POSTINGS_SCHEMA,
        )
        shared_tokens = store(
            postings.groupBy("token")
            .agg(
                F.count("*").alias("uses"),
                F.min("own_fewest").alias("fewest"),
                (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
            )
            .filter("recurs")
            .drop("recurs")
        )
        join_hint = "broadcast" if fits_broadcast(shared_tokens) else "merge"
        return store(postings.join(shared_tokens.hint(join_hint), "token"))

    return union_all(map(count_tokens, range(passes)))


def _assign_signature_roles(
    signatures: DataFrame, pass_bytes: int, store: Store
) -> DataFrame:
    """Flag each signature's segments as queries (``asks``) or sources (``holds``).

    Keeps only signatures shared by an unmatched segment and a segment of an earlier document.
    """

    def assign_roles(signatures: DataFrame) -> DataFrame:
        buckets = (
            signatures.groupBy("signature")
            .agg(
                F.min("doc_id").alias("earliest"),
                F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("latest"),
                F.count("*").alias("crowd"),
            )
            .filter("earliest < latest")
        )
        roles = [
            "is_open AND earliest < doc_id AS asks",
            "is_offered AND doc_id < latest AS holds",
        ]
        memberships = signatures.join(store(buckets), "signature")
        return memberships.selectExpr(
            *_SEGMENT_KEY, "signature", "crowd", *roles
        ).filter("asks OR holds")

    passes = pass_count(signatures.count() * _ROW_BYTES, pass_bytes)
    return run_in_passes(assign_roles, [signatures], ["signature"], passes, store)


def _assign_tiles(memberships: DataFrame, store: Store) -> DataFrame:
    """Assign segments to tiles, pairing each query once with every source that shares a signature.

    Sources are grouped by the signature of their largest bucket, the *anchor*. Each anchor's
    sources and queries are salted into blocks, and each pair of blocks forms a ``tile``.
    """
    source_memberships = memberships.filter("holds")
    largest_bucket = F.max(F.struct("crowd", "signature"))["signature"]
    sources = store(
        source_memberships.groupBy(*_SEGMENT_KEY).agg(largest_bucket.alias("anchor"))
    )
    anchors = (
        source_memberships.join(sources, _SEGMENT_KEY)
        .select("signature", "anchor")
        .distinct()
    )
    queries = memberships.filter("asks").join(store(anchors), "signature")
    queries = queries.select(*_SEGMENT_KEY, "anchor", "asks").distinct()
    members = store(queries.union(sources.withColumn("asks", F.lit(False))))

    is_query = F.col("asks")
    salt_counts = members.groupBy("anchor").agg(
        F.ceil(F.count_if(is_query) / TILE_SEGMENTS).alias("rows"),
        F.ceil(F.count_if(~is_query) / TILE_SEGMENTS).alias("columns"),
    )

    def explode_salts(count_column: str, is_salted_side: Column) -> Column:
        salt = F.array(F.pmod(F.xxhash64(*_SEGMENT_KEY), count_column))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        members.join(store(salt_counts), "anchor")
        .withColumn("row", explode_salts("rows", is_query))
        .withColumn("column", explode_salts("columns", ~is_query))
        .select(
            *_SEGMENT_KEY, "asks", F.xxhash64("anchor", "row", "column").alias("tile")
        )
    )


def _explode_tiles(seated: DataFrame, number: int, passes: int) -> DataFrame:
    """Return one row per tile assignment in the given pass."""
    assignments = F.filter(
        "places", lambda assignment: assign_pass([assignment.tile], passes) == number
    )
    return seated.select(*_SEGMENT_KEY, "words", "unmatched", F.inline(assignments))


def _search(seated: DataFrame, shape: PassageConfig) -> DataFrame:
    """Find ``spans`` where unmatched passages match an earlier source in one of their tiles."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_spans_in_tiles(shape, *tiles.columns)
            for tiles in rebatch_by_group(batches, "tile")
        )

    seated = seated.select("words", "unmatched", "tile", "asks", *_SEGMENT_KEY)
    ordered = seated.repartition("tile").sortWithinPartitions(
        "tile", "asks", *_SEGMENT_KEY
    )
    return map_batches(ordered, search_batches, f"doc_id bigint, spans {_SPANS_TYPE}")


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return the structs' row indices, then one array per field, flattening nested structs."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    fields = pa.table({"entry": lists.flatten()}).flatten().flatten()
    return [rows, *(field.to_numpy() for field in fields.columns)]


def _pack_blocks(texts: pa.Array, doc_ids: pa.Array, extents: pa.ListArray) -> Columns:
    """Extract the given extents from the texts as blocks of packed 32-bit word hashes."""
    words = TokenizedBatch.of(texts)
    hashes = words.hashes().astype(np.uint32)
    rows = np.repeat(np.arange(len(extents)), extents.value_lengths())
    origins, stops, read_by = extents.flatten().flatten()
    starts = words.bounds[rows] + origins.to_numpy()
    ends = np.minimum(words.bounds[rows] + stops.to_numpy(), words.bounds[rows + 1])
    packed = [
        hashes[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ]
    return doc_ids.take(rows), origins, read_by, packed


def _compare_segments(
    shape: PassageConfig,
    votes: int,
    words: pa.Array,
    doc_ids: pa.Array,
    segments: pa.Array,
    sources: pa.ListArray,
    suspects: pa.ListArray,
    matches: pa.ListArray,
) -> Columns:
    """Return each segment's matched word spans and the ``suspects`` with no exact source.

    Also returns a digest of its passages, the unmatched flags and signatures for the tile search.
    """
    segments = segments.to_numpy()
    is_matched, is_unresolved = np.zeros((2, len(segments), _SEGMENT_WORDS), bool)
    rows, starts, stops, _ = _flatten_struct_lists(suspects)
    is_unresolved.flat[
        concat_ranges(rows * _SEGMENT_WORDS + starts - segments[rows], stops - starts)
    ] = True

    source_ids, _, source_words = sources.flatten().flatten()
    decoded_sources = zip(
        source_ids.to_pylist(), _decode_token_ranges(shape, source_words), strict=True
    )
    source_counts = sources.value_lengths().fill_null(0).to_pylist()
    fingerprints = np.zeros(is_matched.shape, np.int64)
    spans = [[] for _ in segments]
    for row, (segment_tokens, segment_fingerprints) in enumerate(
        _decode_token_ranges(shape, words)
    ):
        row_slice = row, slice(len(segment_fingerprints))
        fingerprints[row_slice] = segment_fingerprints
        for source_id, (source_tokens, source_fingerprints) in islice(
            decoded_sources, source_counts[row]
        ):
            is_found = is_in(segment_fingerprints, source_fingerprints)
            is_unresolved[row_slice] &= ~is_found
            if (is_unmatched := ~is_found & ~is_matched[row_slice]).any():
                is_found |= shape.matches(segment_tokens, source_tokens, is_unmatched)
            if (is_new_match := is_found & ~is_matched[row_slice]).any():
                is_matched[row_slice] |= is_new_match
                new_spans = (
                    _shared_spans(
                        shape, is_new_match, is_in(segment_tokens, source_tokens)
                    )
                    + segments[row]
                )
                spans[row] += [(*span, source_id) for span in new_spans.tolist()]

    rows, offsets = np.nonzero(is_unresolved)
    unresolved = pa.StructArray.from_arrays(
        [
            segments[rows] + offsets,
            fingerprints[is_unresolved],
            is_matched[is_unresolved],
        ],
        ["start", "fingerprint", "is_matched"],
    )
    unresolved = to_list_array(unresolved, sizes_to_bounds(is_unresolved.sum(axis=1)))
    digests = splitmix64(fingerprints.view(np.uint64)).sum(axis=1).view(np.int64)
    unmatched = [bits.tobytes() for bits in np.packbits(~is_matched, axis=1)]
    signatures = _compute_signatures(segments, matches, is_matched, votes)
    return doc_ids, segments, spans, unresolved, digests, unmatched, signatures


def _compute_signatures(
    segments: np.ndarray, matches: pa.ListArray, is_matched: np.ndarray, votes: int
) -> pa.ListArray:
    """Compute segment signatures: one per overlapping match pair, or per match if ``votes`` is 1.

    A min-hash is identified by the position of its first occurrence. ``is_open`` marks signatures
    with an unmatched passage. The rest are kept because a matched passage can still be a source.
    """
    entries = np.array(_flatten_struct_lists(matches))
    rows, first, stop, centre, shift, source, _ = entries[:, np.lexsort(entries[1::-1])]
    first, stop = (
        rows * _SEGMENT_WORDS + endpoint - segments[rows] for endpoint in (first, stop)
    )
    left = right = np.arange(len(rows))
    if votes > 1:
        overlaps = first.searchsorted(stop) - left - 1
        left, right = np.repeat(left, overlaps), concat_ranges(left + 1, overlaps)

    unmatched_before = sizes_to_bounds(~is_matched.ravel())
    source_position = centre + shift
    has_unmatched = (
        unmatched_before[np.minimum(stop[left], stop[right])]
        > unmatched_before[first[right]]
    )
    minhash_ids = splitmix64(
        splitmix64(source.astype(np.uint64)) + source_position.astype(np.uint64)
    ).view(np.int64)
    signatures = pa.StructArray.from_arrays(
        [minhash_ids[left] + minhash_ids[right], has_unmatched],
        ["signature", "is_open"],
    )
    return to_list_array(
        signatures, sizes_to_bounds(np.bincount(rows[left], minlength=len(segments)))
    )


def _build_postings(
    shape: PassageConfig, number: int, passes: int, words: pa.Array, *keys: pa.Array
) -> Columns:
    """Build ``_POSTINGS_SCHEMA`` columns for the segment tokens assigned to the given pass."""
    index = SpanIndex(
        shape,
        [segment_tokens for segment_tokens, _ in _decode_token_ranges(shape, words)],
    )
    tokens, rows, min_sizes = index.postings()
    selected = np.flatnonzero(tokens % passes == number)
    return (
        *(key.take(rows[selected]) for key in keys),
        tokens[selected].view(np.int64),
        min_sizes[selected],
    )


def _build_prefixes(
    shape: PassageConfig,
    words: pa.Array,
    doc_ids: pa.Array,
    segments: pa.Array,
    unmatched: pa.Array,
    recurring: pa.ListArray,
) -> Columns:
    """Build ``_PREFIXES_SCHEMA`` columns from recurring tokens sorted by descending frequency."""
    _, _, tokens, min_sizes = _flatten_struct_lists(recurring)
    tokens = tokens.view(np.uint64)
    bounds = sizes_to_bounds(recurring.value_lengths().to_numpy())
    is_unmatched = _unpack_unmatched_flags(unmatched)
    prefixes = []
    for row, (segment_tokens, fingerprints) in enumerate(
        _decode_token_ranges(shape, words)
    ):
        row_slice = slice(bounds[row], bounds[row + 1])
        prefixes.append(
            shape.prefixes(
                segment_tokens,
                is_unmatched[row, : len(fingerprints)],
                tokens[row_slice],
                min_sizes[row_slice],
            )
        )
    rows = np.repeat(
        np.arange(len(prefixes)), [len(signatures) for signatures, _, _ in prefixes]
    )
    *hashes, is_query = map(np.concatenate, zip(*prefixes, strict=True))
    return (
        doc_ids.take(rows),
        segments.take(rows),
        *np.array(hashes).view(np.int64),
        is_query,
    )


def _unpack_unmatched_flags(unmatched: pa.Array) -> np.ndarray:
    """Unpack each segment's bitmask into a row of boolean flags."""
    bits = np.unpackbits(np.frombuffer(b"".join(unmatched.to_pylist()), np.uint8))
    return bits.view(bool).reshape(-1, _SEGMENT_WORDS)


def _find_spans_in_tiles(
    shape: PassageConfig, words: pa.Array, unmatched: pa.Array, *keys: pa.Array
) -> Columns:
    """Find matching spans in complete tiles. Each must list its sources first, in id order."""
    tiles, is_query, doc_ids, segments = (
        key.to_numpy(zero_copy_only=False) for key in keys
    )
    tokens = [
        segment_tokens for segment_tokens, _ in _decode_token_ranges(shape, words)
    ]
    is_unmatched = _unpack_unmatched_flags(unmatched)
    spans = defaultdict(list)
    for start, end in pairwise(find_run_bounds(tiles).tolist()):
        query_start = end - np.count_nonzero(is_query[start:end])
        source_index, source_ids = (
            SpanIndex(shape, tokens[start:query_start]),
            doc_ids[start:query_start],
        )
        for row, earlier_count in enumerate(
            source_ids.searchsorted(doc_ids[query_start:end]), query_start
        ):
            segment_tokens = tokens[row]
            query_mask = is_unmatched[row, : len(segment_tokens) - shape.tokens + 1]
            for source_row, is_new_match in source_index.first_matches(
                segment_tokens, query_mask, earlier_count
            ):
                is_shared = is_in(segment_tokens, tokens[start + source_row])
                new_spans = (
                    _shared_spans(shape, is_new_match, is_shared) + segments[row]
                )
                spans[doc_ids[row]] += [
                    (*span, source_ids[source_row]) for span in new_spans.tolist()
                ]
    return list(spans), list(spans.values())


def _decode_token_ranges(
    shape: PassageConfig, span_words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tokens and passage fingerprints of each packed span."""
    packed = span_words.to_pylist()
    words = np.frombuffer(b"".join(packed), np.uint32)
    tokens = rolling_hashes(words, shape.shingle_words)
    fingerprints = shape.fingerprints(tokens)
    for start, end in pairwise(
        sizes_to_bounds([len(span) // words.itemsize for span in packed]).tolist()
    ):
        yield tokens[start : end - shape.shingle_words + 1], fingerprints[
            start : end - shape.words + 1
        ]


def _shared_spans(
    shape: PassageConfig, is_match: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return the word span from first to last shared token for each run of matching passages."""
    padded = np.concatenate([[False], is_match, [False]])
    first, stop = np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).T
    shared = np.flatnonzero(is_shared)
    last = shared[shared.searchsorted(stop - 1 + shape.tokens) - 1]
    return np.array([shared[shared.searchsorted(first)], last + shape.shingle_words]).T


def _find_exact_match_spans(
    match_results: DataFrame, shape: PassageConfig, store: Store
) -> DataFrame:
    """Find unmatched passages that exactly duplicate an earlier unresolved passage."""
    unresolved = match_results.select("doc_id", F.inline("unsettled"))
    earliest = store(
        unresolved.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest"))
        .filter("source_id < latest")
    )
    span = F.struct("start", (F.col("start") + shape.words).alias("end"), "source_id")
    return (
        unresolved.filter(~F.col("is_matched"))
        .join(earliest, "fingerprint")
        .filter("source_id < doc_id")
        .select("doc_id", span.alias("span"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Return the texts with the word spans removed, and the merged spans as code point offsets."""
    rows = np.flatnonzero(spans.value_lengths().fill_null(0))
    words = TokenizedBatch.of(texts.take(rows))
    results = texts.to_pylist()
    removed = [[] for _ in range(len(texts))]
    for text_index, (row, row_spans) in enumerate(
        zip(rows, spans.take(rows).to_pylist(), strict=True)
    ):
        merged = []
        for start, end, source_id in sorted(tuple(span.values()) for span in row_spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end, source_id])
        first_word = words.bounds[text_index]
        text_start = words.text_starts[text_index]
        for start, end, source_id in merged:
            start = words.starts[first_word + start]
            end = words.ends[first_word + end - 1]
            removed[row].append((start - text_start, end - text_start, source_id))
        gaps = pairwise([(0, 0), *removed[row], (None, None)])
        results[row] = "".join(
            results[row][before[1] : after[0]] for before, after in gaps
        )
    return results, removed
