"""Finding words of a lexicon, misspelled ones too."""

from __future__ import annotations

#: Terms shorter than this are only found as they are spelled.
LEAST_FUZZY = 5
#: Digits and signs that stand for letters inside words.
LOOKALIKES = str.maketrans("013457", "oieast")


class Lexicon:
    """Words and stems with weights, kept as a trie.

    A word is looked up by walking the trie and a Levenshtein automaton
    together: the automaton's state is the set of places in the word that can be
    reached with no edit or one, and a branch of the trie is left as soon as
    both sets are empty.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self._trie: dict = {}
        for word, weight in words.items():
            node = self._trie
            for c in word:
                node = node.setdefault(c, {})
            node[""] = (weight, len(word))
        self._words, self._stems = words, stems
        self._stem_lengths = sorted({len(s) for s in stems})
        fuzzy = [w for w in words if len(w) >= LEAST_FUZZY]
        self._starts = {w[:3] for w in fuzzy}
        self._ends = {w[-n:] for w in fuzzy for n in (2, 3)}

    def find(self, word: str) -> tuple[float, int] | None:
        """Weight and number of edits (0 or 1) of the best term for a word, if any has one."""
        exact = [self._words.get(word, 0.0)]
        exact += [self._stems.get(word[:n], 0.0) for n in self._stem_lengths if n <= len(word)]
        if max(exact) > 0:
            return max(exact), 0
        # One edit leaves the first three letters as they are, or the last two, three of long words.
        if len(word) >= LEAST_FUZZY - 1 and (
                word[:3] in self._starts or word[-3 if len(word) > 7 else -2:] in self._ends):
            weight = self._one_edit(word)
            if weight:
                return weight, 1
        return None

    def _one_edit(self, word: str) -> float:
        best, n = 0.0, len(word)
        branches = [(self._trie, 1, 3)]  # bit i: i letters are read; with no edit, with one
        while branches:
            node, none, one = branches.pop()
            for c, child in node.items():
                if not c:
                    weight, length = child
                    if one >> n & 1 and length >= LEAST_FUZZY:
                        best = max(best, weight)
                    continue
                same = sum(1 << i for i in range(n) if word[i] == c)
                to = (none & same) << 1
                # With one edit: a match after it, another letter, a missing one or one too many.
                after = (one & same) << 1 | none << 1 | none | to << 1
                after &= (1 << n + 1) - 1
                if to or after:
                    branches.append((child, to, after))
        return best
