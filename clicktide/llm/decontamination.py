"""Benchmark decontamination: detect benchmark passages in documents, allowing word substitutions.

A spaced seed is a hash of the words at the ``#`` positions of a mask. Every position of every
document is hashed under each mask and joined to the benchmark seeds. Each candidate hit is then
verified against the surrounding words. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookups import (
    look_up,
    broadcast_if_small,
    bloom_prefilter,
    text_digest,
)

# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, Han.
_UNSPACED_SCRIPTS = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff"
    r"\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{323af}"
)
# Most letters are ASCII, which the first character class matches without a Unicode property lookup.
_WORD = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"


@dataclass(frozen=True)
class OverlapConfig:
    """Leak criteria: ``words`` consecutive words of an item, with at most ``substitutions`` changed.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces.
    The ``masks`` must detect every such overlap, regardless of where the substitutions are. Shorter
    items must match over their full length, with the substitution limit scaled proportionally and
    rounded down. Even one-word items are matched, so exclude items, such as bare answers, that
    could appear in any text by chance.
    """

    words: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("#######", "#-#-###--##", "###--#-###")

    def placements(self, length: int | None = None) -> list[tuple[str, int]]:
        """Return a small set of (mask, offset) pairs that detects every match of ``length`` words.

        For a short item that ``masks`` cannot cover, fall back to the highest-weight mask with at
        most one gap that can.
        """
        length = length or self.words
        fallback_masks = (
            ["-".join(filter(None, ("#" * (weight - suffix_len), "#" * suffix_len)))]
            for weight in range(length if length < self.words else 0, 0, -1)
            for suffix_len in range(weight // 2 + 1)
        )
        for masks in chain([self.masks], fallback_masks):
            if selected := _covering_placements(
                masks, length, length * self.substitutions // self.words
            ):
                return selected
        raise ValueError("these masks would miss some overlaps")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with one entry per matched benchmark item.

    Each entry holds the ``item_id``, the span of its overlaps (``start_word`` to exclusive
    ``end_word``), and the minimum ``substitutions`` among them. A passage shared by several items
    is reported for each. Null and empty texts on either side never match. The result depends only
    on a row's text, so null and duplicate ids have no effect. Texts are never truncated and take
    8 bytes per word. The row count is preserved, so empty input gives empty output. An empty
    benchmark flags nothing.
    """
    windows = _benchmark_windows(benchmark, config, item_id, item_text)
    leaks = _aggregate_leaks(_matches(docs, windows, config, text), windows)
    joined, match_col = look_up(docs, leaks, digest=text_digest(text))
    new_columns = {
        "contaminated": F.col(match_col).isNotNull(),
        "leaks": F.coalesce(F.col(match_col)["leaks"], F.array()),
    }
    return joined.withColumns(new_columns).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the schema unchanged."""
    matches = _matches(
        docs, _benchmark_windows(benchmark, config, item_id, item_text), config, text
    )
    joined, match_col = look_up(
        docs, matches.select("digest").distinct(), digest=text_digest(text)
    )
    return joined.filter(F.isnull(match_col)).drop(match_col)


def _benchmark_windows(
    benchmark: DataFrame, config: OverlapConfig, item_id: str, item_text: str
) -> DataFrame:
    """Return every sliding ``window`` of hashed words in the benchmark, with its ``item_id``."""
    items = benchmark.select(
        F.col(item_id).alias("item_id"), _hash_words(item_text).alias("words")
    )
    starts = items.select("*", _start_positions("words", config.words).alias("start"))
    window = F.slice("words", F.col("start") + 1, config.words)
    return starts.select(window.alias("window"), "item_id")


def _matches(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig, text: str
) -> DataFrame:
    """Find occurrences of the distinct benchmark windows in each text, keyed by text ``digest``."""
    lengths = windows.agg(F.collect_set(F.size("window"))).first()[0]
    placements = {
        n: config.placements(n) for n in sorted({config.words, *lengths}) if n > 0
    }
    masks = sorted(
        {mask for mask_offsets in placements.values() for mask, _ in mask_offsets}
    )
    seeds = broadcast_if_small(
        _benchmark_seeds(windows.select("window").distinct(), placements)
    )
    texts = docs.select(
        text_digest(text).alias("digest"), _hash_words(text).alias("words")
    )
    return _verify_hits(
        _find_candidate_hits(texts, seeds, masks, config).join(seeds, "seed"), config
    )


def _aggregate_leaks(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate matches into one ``leaks`` array per contaminated text ``digest``."""
    leak = F.struct("item_id", "start_word", "end_word", "substitutions")
    return (
        matches.join(broadcast_if_small(windows.distinct()), "window")
        .groupBy("digest", "item_id")
        .agg(
            F.min("start").alias("start_word"),
            F.max(F.col("start") + F.size("window")).alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )


def _covering_placements(
    masks: Sequence[str], length: int, substitutions: int
) -> list[tuple[str, int]]:
    """Greedily select placements covering all substitution cases, or return [] if impossible."""
    candidates = {
        (mask, offset): {offset + position for position in _mask_positions(mask)}
        for mask in sorted(masks, key=len)
        for offset in range(length - len(mask) + 1)
    }
    uncovered = list(combinations(range(length), substitutions))
    if not all(
        any(positions.isdisjoint(case) for positions in candidates.values())
        for case in uncovered
    ):
        return []
    selected = [next(iter(candidates))]
    while uncovered := [
        case for case in uncovered if not candidates[selected[-1]].isdisjoint(case)
    ]:
        selected.append(
            max(
                candidates,
                key=lambda key: sum(map(candidates[key].isdisjoint, uncovered)),
            )
        )
    return selected


def _mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


def _hash_words(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed_hash(words_col: str, start: Column, mask: str) -> Column:
    """Hash the masked words. Out-of-range words are null and skipped, so such seeds never match."""
    return F.xxhash64(
        F.lit(mask), *(F.get(words_col, start + i) for i in _mask_positions(mask))
    )


def _start_positions(words_col: str, length: int) -> Column:
    """Explode to the start position of each window of ``length`` words, always including 0."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size(words_col) - length, F.lit(0)))
    )


def _benchmark_seeds(windows: DataFrame, placements: dict[int, list]) -> DataFrame:
    """Explode each ``window`` into one row per ``seed``, with the seed's ``offset`` in it."""
    seed_structs = (
        F.struct(
            _seed_hash("window", F.lit(offset), mask).alias("seed"),
            F.lit(offset).alias("offset"),
            (F.size("window") == length).alias("fits"),
        )
        for length, mask_offsets in placements.items()
        for mask, offset in mask_offsets
    )
    return (
        windows.select("*", F.inline(F.array(*seed_structs)))
        .filter("fits")
        .drop("fits")
    )


def _find_candidate_hits(
    texts: DataFrame, seeds: DataFrame, masks: Sequence[str], config: OverlapConfig
) -> DataFrame:
    """Return document seeds that pass a Bloom filter of the benchmark seeds, with context words.

    Prefiltering keeps most seeds out of the shuffle when the benchmark is too large to broadcast.
    """
    position = F.col("position")
    min_mask_len = min(map(len, masks))
    seed_expr = F.explode(
        F.array(*(_seed_hash("words", position, mask) for mask in masks))
    )
    positions = texts.select(
        "*", _start_positions("words", min_mask_len).alias("position")
    )
    context_start = F.greatest(position - config.words, F.lit(0))
    return bloom_prefilter(
        positions.withColumn("seed", seed_expr), seeds, "seed"
    ).select(
        "digest",
        "seed",
        "position",
        context_start.alias("first"),
        F.slice("words", context_start + 1, 2 * config.words).alias("around"),
    )


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep hits whose window fits inside the text and is within the substitution limit.

    Higher-order array functions keep this rarely run step out of the whole-stage codegen loop over
    all seeds, which would otherwise become too large for the JVM to compile.
    """
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    context_offset = start - F.col("first")
    mismatches = F.filter(
        "window", lambda word, i: word != F.get("around", context_offset + i)
    )
    max_substitutions = F.floor(length * config.substitutions / config.words)
    return (
        hits.filter((start >= 0) & (context_offset + length <= F.size("around")))
        .withColumns({"start": start, "substitutions": F.size(mismatches)})
        .filter(F.col("substitutions") <= max_substitutions)
    )
