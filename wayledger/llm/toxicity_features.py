"""Dense feature extraction for the toxicity classifier, and stem extraction for its lexicon."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayledger.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    get_parent_indices,
    sum_segments,
)
from wayledger.llm.words import split_words

# Common English insults that seed the lexicon. Training labels can override them.
SEED_INSULTS = (
    "asshole bastard bitch clown cretin degenerate dickhead disgusting dumb dumbass fuck fucking"
    " idiot idiotic idiots imbecile jackass jerk loser losers moron morons pathetic scum scumbag"
    " shithead slut stupid trash twat vermin wanker whore worthless"
).split()

# Second-person pronouns in English, Spanish, French and German.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur tú tu usted ustedes vos toi vous dich dir dein deine euch"
).split()

STRENGTH_TIERS = (0.5, 0.7, 0.85)
DENSITY_WINDOWS = (64, 256)
FEATURES = (
    *(
        f"density_{tier}_in_{window}"
        for tier in STRENGTH_TIERS
        for window in DENSITY_WINDOWS
    ),
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

WORD_END = " "
_STEM_LENGTHS = range(3, 9)
_MASKED_LETTER_PATTERN = r"\pL[0-9@$*#]+\pL|\pL!+\pL|\pL([._-]\pL){2}"


def _build_byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_UPPERCASE_MASK = _build_byte_mask(bytes(range(ord("A"), ord("Z") + 1)))
_PUNCTUATION_MASK = _build_byte_mask(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_EXCLAMATION_MASK = _build_byte_mask(b"!?")
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Stems and ``WORD_END``-terminated whole words, each with a strength between 0 and 1."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the maximum strength among the terms that are a prefix of each word."""
        terms, word_indices = extract_terms(vocabulary)
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        result = np.zeros(len(vocabulary))
        np.maximum.at(
            result, word_indices[term_ids >= 0], self.strengths[term_ids[term_ids >= 0]]
        )
        return result


def extract_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all stems and whole-word terms, each with the index of its source word.

    Words are normalized by lowercasing, decoding leetspeak and removing any remaining
    non-letter characters.
    """
    data, offsets = to_ragged_bytes(pc.utf8_lower(vocabulary))
    deobfuscated = to_binary_column(_LEETSPEAK_TABLE[data], offsets).view(pa.string())
    normalized = pc.replace_substring_regex(deobfuscated, r"[^\pL\pM]+", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in (*_STEM_LENGTHS, 1)]
    stems = [
        pc.utf8_slice_codeunits(normalized.take(indices), 0, length)
        for indices, length in zip(word_indices, _STEM_LENGTHS)
    ]
    whole_words = pc.binary_join_element_wise(
        normalized.take(word_indices[-1]), WORD_END, ""
    )
    return pa.concat_arrays([*stems, whole_words]), np.concatenate(word_indices)


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for a text without words.

    Each density is the maximum over a sliding window, with short texts treated as padded to the
    window size. Surrounding abusive content with clean text therefore cannot lower it.
    """
    words = split_words(texts)
    doc_indices = get_parent_indices(words.bounds)
    word_counts = np.maximum(words.counts, 1)
    strengths = lexicon.strength_of(words.vocabulary)[words.ids]
    data, byte_offsets = to_ragged_bytes(texts)

    def max_per_doc(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, doc_indices[positions], values)
        return result

    def max_density(tier: float, window: int) -> np.ndarray:
        hits = np.flatnonzero(strengths >= tier)
        window_ends = np.minimum(hits + window, words.bounds[doc_indices[hits] + 1])
        hit_counts = np.searchsorted(hits, window_ends) - np.arange(len(hits))
        return max_per_doc(hits, hit_counts) / window

    def to_word_mask(vocabulary_mask: pa.Array) -> np.ndarray:
        return vocabulary_mask.to_numpy(zero_copy_only=False)[words.ids]

    def word_rate(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.bounds) / word_counts

    def byte_rate(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask[data], byte_offsets) / np.maximum(
            np.diff(byte_offsets), 1
        )

    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, '.,:;!?"()'))
    is_second_person = to_word_mask(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
    )
    in_lexicon = strengths >= STRENGTH_TIERS[0]
    # The closest pronoun and lexicon term are always consecutive matches of different types.
    matches = np.flatnonzero(is_second_person | in_lexicon)
    is_mixed_pair = (np.diff(doc_indices[matches]) == 0) & np.diff(
        is_second_person[matches]
    )

    return np.column_stack(
        [
            *(
                max_density(tier, window)
                for tier in STRENGTH_TIERS
                for window in DENSITY_WINDOWS
            ),
            max_per_doc(np.flatnonzero(in_lexicon), strengths[in_lexicon]),
            word_rate(is_second_person),
            max_per_doc(
                matches[1:][is_mixed_pair], 1 / np.diff(matches)[is_mixed_pair]
            ),
            byte_rate(_UPPERCASE_MASK),
            word_rate(to_word_mask(pc.utf8_is_upper(words.vocabulary))),
            byte_rate(_PUNCTUATION_MASK),
            byte_rate(_EXCLAMATION_MASK),
            word_rate(
                to_word_mask(
                    pc.match_substring_regex(words.vocabulary, _MASKED_LETTER_PATTERN)
                )
            ),
        ]
    )
