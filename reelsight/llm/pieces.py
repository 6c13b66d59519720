"""All ways to cut words into the pieces of a public vocabulary, shared between words.

Words with a common beginning share the ways to cut it. So the distinct words go into a
trie, and scores of a dynamic program over positions become scores of its nodes, worked
out once each. Words are inserted in sorted order: then the nodes of the current word are
all that has to be at hand.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np


def endings(pieces: Sequence[str]) -> dict[str, int | None]:
    """Every ending of every piece, with the piece's number where the ending is a whole piece."""
    found: dict[str, int | None] = {p[i:]: None for p in pieces for i in range(1, len(p))}
    return found | {p: i for i, p in enumerate(pieces)}


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file, most frequent first.

    A leading U+2581 marks the beginning of a word. Control, unknown and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in usual]


class PieceTrie:
    """The trie of some words, with an edge to each node from every node that one piece before it.

    words are distinct and sorted; pieces is what endings() returns. A character without a
    piece of its own is an edge with piece number -(its UTF-8 bytes). ends: the node of each word.
    Node 0 is the root.
    """

    def __init__(self, words: Sequence[str], pieces: dict[str, int | None]):
        source, piece, target, depth, ends = array("i"), array("i"), array("i"), array("i", [0]), array("i")
        path, last, find, node = [0], "", pieces.get, 0
        for word in words:
            same = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                same += 1
            del path[same + 1:]
            for end in range(same + 1, len(word) + 1):
                node += 1
                depth.append(end)
                path.append(node)
                start = end - 1
                number = find(word[start:end], -1)
                if number is None or number < 0:
                    source.append(path[start])
                    piece.append(-len(word[start].encode("utf-8", "replace")))
                    target.append(node)
                # Longer and longer pieces that end here, until no piece ends like this.
                while number != -1:
                    if number is not None:
                        source.append(path[start])
                        piece.append(number)
                        target.append(node)
                    start -= 1
                    if start < 0:
                        break
                    number = find(word[start:end], -1)
            ends.append(path[len(word)])
            last = word
        # Edges by the depth of their target: all nodes of one depth are scored at once.
        self.size, self.ends = node + 1, np.array(ends)
        targets, depths = np.array(target), np.array(depth)
        order = np.argsort(depths[targets], kind="stable")
        self.source, self.piece, self.target = np.array(source)[order], np.array(piece)[order], targets[order]
        self.levels = np.searchsorted(depths[self.target], np.arange(1, depths.max() + 2))

    def forward(self, first: np.ndarray, step: np.ufunc, weights: np.ndarray, merge: np.ufunc) -> np.ndarray:
        """Scores of the words: merge over the edges to a node of step(score of source, weight of edge)."""
        scores = np.zeros((self.size, *first.shape), dtype=first.dtype)
        scores[0] = first
        for low, high in zip(self.levels[:-1], self.levels[1:]):
            target = self.target[low:high]
            groups = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
            ways = step(scores[self.source[low:high]], weights[self.piece[low:high]])
            scores[target[groups]] = merge.reduceat(ways, groups, axis=0)
        return scores[self.ends]


#: Letters of the words in one trie, to bound its memory. A longer word has a trie of its own.
TRIE_LETTERS = 1_000_000


def score_words(words: Sequence[str], pieces: dict[str, int | None], first: np.ndarray, step: np.ufunc,
                weights: np.ndarray, merge: np.ufunc) -> np.ndarray:
    """PieceTrie.forward for any number of distinct words, in any order."""
    order = sorted(range(len(words)), key=words.__getitem__)
    scores = np.zeros((len(words), *first.shape), dtype=first.dtype)
    ends = np.cumsum([len(words[k]) for k in order])
    start = 0
    while start < len(words):
        most = (ends[start - 1] if start else 0) + TRIE_LETTERS
        end = max(start + 1, int(np.searchsorted(ends, most, side="right")))
        part = order[start:end]
        scores[part] = PieceTrie([words[k] for k in part], pieces).forward(first, step, weights, merge)
        start = end
    return scores
