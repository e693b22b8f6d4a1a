"""Extract dense toxicity features over sliding windows of text."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.texts import (
    Utf8,
    Words,
    fold_case,
    split_long_text,
    lengths_to_offsets,
    run_positions,
    run_sums,
)

# Common English insults and profanity. Other languages and slang are learned from the labels.
ABUSIVE_WORDS = tuple(
    """asshole bastard bitch bullshit coward crap creep cretin degenerate dickhead dimwit disgusting
    douchebag dumb dumbass filth fool freak fuck fucking idiot idiots imbecile jackass jerk liar
    loser losers lowlife moron morons parasite pathetic prick scum scumbag shit stupid trash ugly
    vermin vile wanker worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish, excluding ambiguous ones.
SECOND_PERSON = tuple(
    """you your yours yourself yourselves you're u ur dich dir dein deine euch
    tu toi vous votre tú usted ustedes vosotros""".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Windows overlap by 50%, so any passage up to half this length fits entirely in one window.
WINDOW_WORDS = 400
STEM_LETTERS = 5
NEAR_WORDS = 5
BURST_WORDS = 50
# A learned term counts toward every tier whose strength threshold it meets.
STRENGTH_TIERS = (0.3, 0.6, 0.85)

ToxicityScorer = Callable[[dict[str, np.ndarray]], np.ndarray]

_OVERLAP_BYTES = 32 * WINDOW_WORDS
_EDGE_PUNCTUATION = "".join(
    c for c in string.punctuation + "«»“”‘’¡¿…" if c not in LEET_SUBSTITUTIONS
)
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#_.]+\pL|^[0-9@$]\pL{2}|\pL{2}[0-9@$]$"


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, each with a strength from 0 to 1. Stems end in ``*``."""

    terms: Sequence[str] = ()
    strengths: Sequence[float] = ()


def document_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of words and stems, and the distinct (text, term) index pairs."""
    words = Words.of(texts)
    normalized, _ = _normalize_words(words.spellings)
    encoded = pa.concat_arrays([normalized, _stems(normalized)]).dictionary_encode()
    term_idx = (
        encoded.indices.fill_null(-1).to_numpy().reshape(2, -1)[:, words.spelling]
    )
    text_idx, _ = run_positions(words.counts)
    pairs = np.sort((term_idx.astype(np.int64) * len(texts) + text_idx)[term_idx >= 0])
    term_idx, text_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
    return encoded.dictionary, text_idx, term_idx


class Featurizer:
    """Computes toxicity features for batches of texts."""

    def __init__(self, lexicon: Lexicon, abusive_words: Sequence[str] = ABUSIVE_WORDS):
        self._terms = pa.array(lexicon.terms, pa.large_string())
        self._strengths = np.append(lexicon.strengths, 0.0)
        self._abusive = fold_case(pa.array(abusive_words, pa.large_string()))
        self._second_person = fold_case(pa.array(SECOND_PERSON, pa.large_string()))

    def by_name(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each window's text index and the per-window feature values, keyed by name.

        Every text has at least one window, with all-zero features if it has no words. Densities are
        normalized by ``WINDOW_WORDS`` even for shorter texts, so benign words do not dilute an insult.
        """
        words, stride = Words.of(texts), WINDOW_WORDS // 2
        text_idx, position = run_positions(words.counts)
        window_text_idx, window_pos = run_positions(
            np.maximum((words.counts - 1) // stride, 1)
        )
        window_starts = words.bounds[window_text_idx] + window_pos * stride
        window_ends = np.minimum(
            window_starts + WINDOW_WORDS, words.bounds[window_text_idx + 1]
        )
        normalized, is_obfuscated = _normalize_words(words.spellings)

        def expand_to_words(spelling_values: pa.Array) -> np.ndarray:
            return spelling_values.to_numpy(zero_copy_only=False)[words.spelling]

        def sum_by_window(word_values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(word_values)
            return prefix_sums[window_ends] - prefix_sums[window_starts]

        def compute_density(word_values: np.ndarray) -> np.ndarray:
            return sum_by_window(word_values) / WINDOW_WORDS

        def assign_to_windows(word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return (window, word) index pairs for every window containing each given word."""
            first_idx = word_idx.searchsorted(window_starts)
            window_idx, offset = run_positions(
                word_idx.searchsorted(window_ends) - first_idx
            )
            return window_idx, word_idx[first_idx[window_idx] + offset]

        def max_by_window(window_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(window_text_idx))
            np.maximum.at(maxima, window_idx, values)
            return maxima

        def count_nearby(
            idx: np.ndarray, flags: np.ndarray, before: int, after: int
        ) -> np.ndarray:
            """Count the flagged words near each given word, without crossing text boundaries."""
            cumsum = lengths_to_offsets(flags)
            end = words.bounds[text_idx[idx] + 1]
            return (
                cumsum[np.minimum(idx + after + 1, end)]
                - cumsum[idx - position[idx].clip(max=before)]
            )

        is_listed = expand_to_words(pc.is_in(normalized, self._abusive))
        features = {"listed_density": compute_density(is_listed)}
        is_hit = is_listed
        for name, terms in (("word", normalized), ("stem", _stems(normalized))):
            term_idx = expand_to_words(pc.index_in(terms, self._terms).fill_null(-1))
            strength = self._strengths[term_idx]
            for tier in STRENGTH_TIERS:
                features[f"{name}_density_{tier}"] = compute_density(strength >= tier)
            window_idx, match_idx = assign_to_windows(np.flatnonzero(term_idx >= 0))
            _, first_idx = np.unique(
                window_idx * len(self._terms) + term_idx[match_idx], return_index=True
            )
            window_idx, term_strengths = (
                window_idx[first_idx],
                strength[match_idx[first_idx]],
            )
            features[f"strongest_{name}"] = max_by_window(window_idx, term_strengths)
            features[f"{name}_variety"] = np.bincount(
                window_idx, term_strengths**4, len(window_text_idx)
            )
            is_hit = is_hit | (strength >= STRENGTH_TIERS[1])

        window_idx, hits = assign_to_windows(np.flatnonzero(is_hit))
        is_second_person = expand_to_words(pc.is_in(normalized, self._second_person))
        is_targeted = count_nearby(hits, is_second_person, NEAR_WORDS, NEAR_WORDS) > 0
        is_multichar = pc.greater(pc.utf8_length(normalized), 1)
        is_all_caps = pc.and_(pc.utf8_is_upper(words.spellings), is_multichar)
        utf8 = Utf8.of(words.spellings)
        window_bytes = np.maximum(sum_by_window(words.ends - words.starts), 1)

        def compute_byte_rate(*ranges: str) -> np.ndarray:
            flags = [
                (utf8.data >= ord(r[0])) & (utf8.data <= ord(r[-1])) for r in ranges
            ]
            spelling_counts = run_sums(np.logical_or.reduce(flags), utf8.bounds)
            return sum_by_window(spelling_counts[words.spelling]) / window_bytes

        return window_text_idx, features | {
            "densest_burst": max_by_window(
                window_idx, count_nearby(hits, is_hit, 0, BURST_WORDS - 1)
            ),
            "second_person_density": compute_density(is_second_person),
            "hits_near_second_person": np.bincount(
                window_idx, is_targeted, len(window_text_idx)
            ),
            "shouted_density": compute_density(expand_to_words(is_all_caps)),
            "capital_rate": compute_byte_rate("AZ"),
            "exclamation_rate": compute_byte_rate("!", "?"),
            "punctuation_rate": compute_byte_rate("!/", ":@", "[`", "{~"),
            "disguised_density": compute_density(expand_to_words(is_obfuscated)),
            "disguised_hit_density": compute_density(
                expand_to_words(is_obfuscated) & is_hit
            ),
        }

    def worst_windows(
        self, texts: pa.Array, scorer: ToxicityScorer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and features of each text's highest-scoring window."""
        candidates = []
        for chunk in split_long_text(texts, _OVERLAP_BYTES):
            text_idx, features = self.by_name(chunk)
            scores = scorer(features)
            matrix = np.column_stack(list(features.values()))
            top_idx = np.lexsort((-scores, text_idx))[
                text_idx.searchsorted(np.arange(len(chunk)))
            ]
            candidates.append((scores[top_idx], matrix[top_idx]))
        return max(candidates, key=lambda candidate: candidate[0].max(initial=0))


def _normalize_words(spellings: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return case-folded, punctuation-trimmed, deobfuscated words and a mask of obfuscated ones."""
    normalized = pc.utf8_trim(fold_case(spellings), characters=_EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = normalized.filter(is_obfuscated)
    for symbol, letter in (
        *LEET_SUBSTITUTIONS.items(),
        ("!", "i"),
        (".", ""),
        ("_", ""),
    ):
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(normalized, is_obfuscated, deobfuscated), is_obfuscated


def _stems(words: pa.Array) -> pa.Array:
    stems = pc.utf8_replace_slice(words, STEM_LETTERS, 1 << 40, "*")
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(words), STEM_LETTERS), stems, None
    )
