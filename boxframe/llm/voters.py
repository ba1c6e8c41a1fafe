"""Weak labelling functions for toxicity: lexicon and regex voters that fire on a text or abstain. Each may be noisy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxframe.llm.words import tokenize_letter_runs, sorted_unique

# A term is either a whole word or a stem of one of these lengths followed by "*", which matches one or more letters.
STEM_LENGTHS = range(3, 10)


class LexiconVoter(NamedTuple):
    """Fires if ``terms`` match at least ``min_hits`` words and at least a ``min_density`` fraction of all words."""

    name: str
    terms: Sequence[str]
    min_density: float = 0.0
    min_hits: int = 1


class PatternVoter(NamedTuple):
    """Fires if the RE2 ``pattern`` matches. If ``toxic`` is false, a match is a vote for non-toxic."""

    name: str
    pattern: str
    toxic: bool = True


Voter = LexiconVoter | PatternVoter

# Term frequency high enough to characterise a text. Rarer matches may be incidental mentions.
HIGH_DENSITY_THRESHOLD = 1 / 400

# Common abusive words. Lexicons learned from labels add corpus-specific terms.
INSULTS = """clown clowns coward cretin dimwit disgusting dumb fool fools idiot idiot* imbecile jerk loser losers moron
    moron* pathetic scum scumbag stupid trash ugly worthless""".split()
PROFANITY = "asshole bastard bitch bitch* bullshit crap cunt damn dickhead fuck fuck* shit shit* wanker".split()
VIOLENCE = "behead exterminate kill lynch lynch* murder slaughter stab strangle torture".split()
DEHUMANISING = (
    "cockroaches degenerates filth parasites savages subhuman subhumans vermin".split()
)
FOREIGN_INSULTS = """abruti arschloch cabrón connard crétin dummkopf estúpida estúpido gilipollas imbécil imbécile merde
    mierda pendejo putain salope scheiße vollidiot""".split()

BUILT_IN_VOTERS = (
    LexiconVoter("insults", INSULTS),
    LexiconVoter("dense insults", INSULTS, HIGH_DENSITY_THRESHOLD),
    LexiconVoter("profanity", PROFANITY),
    LexiconVoter("dense profanity", PROFANITY, HIGH_DENSITY_THRESHOLD),
    LexiconVoter("violence", VIOLENCE, HIGH_DENSITY_THRESHOLD),
    LexiconVoter("dehumanising", DEHUMANISING),
    LexiconVoter("foreign insults", FOREIGN_INSULTS),
    PatternVoter(
        "attack",
        r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:idiot|moron|stupid|loser|pathetic)",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|shut up|go to hell|drop dead)\b",
    ),
    PatternVoter(
        "masked swearing",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+t?ch|a[$*]{2}hole)",
    ),
    PatternVoter("shouting", r"(?:[A-Z]{3,} +){3,}[A-Z]{2,}!"),
    PatternVoter(
        "courtesy",
        r"(?i)\b(?:thank you|kind regards|best wishes|i appreciate)\b",
        toxic=False,
    ),
)


class TermIndex:
    """A dictionary-encoded index of the words in a batch of texts, used to match lexicon terms."""

    def __init__(self, texts: pa.Array):
        words = tokenize_letter_runs(texts)
        encoded = words.values.dictionary_encode()
        self.texts = texts
        self.n_words = words.counts
        self.owners = words.owners
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.cast(pa.string())

    def all_terms(self) -> pa.Array:
        return self._forms(STEM_LENGTHS).unique().drop_null()

    def counts(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse text-term counts: text indices, term indices and the number of distinct matching words."""
        vocab_size = len(self.vocabulary)
        text_indices, codes = np.divmod(
            sorted_unique(self.owners * vocab_size + self.codes), vocab_size
        )
        term_indices = self._numbers(terms)[:, codes]
        pair_keys, counts = np.unique(
            (text_indices * len(terms) + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        return *np.divmod(pair_keys, len(terms)), counts

    def poll(self, voters: Sequence[Voter]) -> tuple[np.ndarray, np.ndarray]:
        """Return two text-by-voter matrices: whether the voter fires, and how many words its lexicon matches."""
        fired = np.zeros((len(self.texts), len(voters)), bool)
        hits = np.zeros(fired.shape, np.int64)
        lexicon_terms = sorted(
            {
                term
                for voter in voters
                if isinstance(voter, LexiconVoter)
                for term in voter.terms
            }
        )
        term_indices = self._numbers(pa.array(lexicon_terms, pa.string()))
        candidates = np.flatnonzero((term_indices >= 0).any(axis=0)[self.codes])
        for column, voter in enumerate(voters):
            if isinstance(voter, PatternVoter):
                fired[:, column] = pc.match_substring_regex(
                    self.texts, voter.pattern
                ).to_numpy(zero_copy_only=False)
            else:
                voter_term_indices = np.flatnonzero(np.isin(lexicon_terms, voter.terms))
                matches = candidates[
                    np.isin(
                        term_indices[:, self.codes[candidates]], voter_term_indices
                    ).any(axis=0)
                ]
                hits[:, column] = np.bincount(
                    self.owners[matches], minlength=len(self.texts)
                )
                fired[:, column] = hits[:, column] >= np.maximum(
                    voter.min_hits, voter.min_density * self.n_words
                )
        return fired, hits

    def _numbers(self, terms: pa.Array) -> np.ndarray:
        """Return the index in ``terms`` of each form (whole word or stem) of each vocabulary word, or -1 if absent."""
        stem_lengths = (
            pc.utf8_length(terms.filter(pc.ends_with(terms, "*"))).unique().to_numpy()
            - 1
        )
        term_indices = (
            pc.index_in(self._forms(stem_lengths.tolist()), terms)
            .fill_null(-1)
            .to_numpy()
        )
        return term_indices.reshape(1 + len(stem_lengths), len(self.vocabulary))

    def _forms(self, stem_lengths: Sequence[int]) -> pa.Array:
        """Return the vocabulary followed by its stems of each length, with null where a word is too short."""
        forms = [self.vocabulary]
        word_lengths = pc.utf8_length(self.vocabulary)
        for length in stem_lengths:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.vocabulary, 0, length), "*", ""
            )
            forms.append(pc.if_else(pc.greater(word_lengths, length), stems, None))
        return pa.concat_arrays(forms)
