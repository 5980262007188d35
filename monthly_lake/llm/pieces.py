"""Encoding texts with the pieces of a SentencePiece model, the most probable segmentations first, and decoding."""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import accumulate
from math import inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How pieces write a space.
SPACE = "▁"
#: Different words whose segmentations a task remembers, and that it segments at a time.
WORDS_KEPT = 600_000
WORDS_AT_ONCE = 50_000
#: Different words whose next best segmentations a task remembers.
CHOICES_KEPT = 50_000
#: Texts whose new words are segmented together.
TEXTS_AT_ONCE = 512
#: Bits of a character's code in a key of the piece tree.
CODE_BITS = 21


#: A word's cheapest segmentation: its ids, its cost, and how much more the next one costs.
Best = tuple[bytes, float, float]

#: A place in a text's ids, how many ids leave it, and those that take their place.
Change = tuple[int, int, bytes]


class PieceModel:
    """The pieces of a model file, with costs: negative log probabilities.

    Unigram models hold those. BPE models rank their pieces instead, and a rank becomes a probability by Zipf's law.
    Characters without a piece, and a literal U+2581, are spelled in byte pieces, so every text can be encoded and
    decodes to itself.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        plain = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
        ranked = all(model.get_score(i).is_integer() for i in plain)
        spread = log(max(2, len(plain)))
        self.pieces = {
            model.id_to_piece(i).replace(SPACE, " "): (i, log((rank + 2) * spread) if ranked else -model.get_score(i))
            for rank, i in enumerate(plain)
        }
        self.longest = max(map(len, self.pieces))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_cost = 2 * max(cost for _, cost in self.pieces.values())
        for b in range(128):
            self.pieces.setdefault(chr(b), (self.bytes[b], self.byte_cost))
        self.spelled = {i: piece.encode() for piece, (i, _) in self.pieces.items()}
        self.spelled |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self._grow_tree()
        self._known: dict[str, Best] = {}
        self._choices = lru_cache(CHOICES_KEPT)(self._other_choices)

    def _grow_tree(self) -> None:
        """The pieces' characters as a tree: sorted keys (node, character), and each key's next node and piece."""
        nodes: dict[str, int] = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted(((nodes[p[:-1]] << CODE_BITS) | ord(p[-1]), n, *self.pieces.get(p, (-1, inf))) for p, n in nodes.items() if p)
        keys, following, ids, costs = zip(*steps, strict=True)
        self._keys, self._next = np.array(keys), np.array(following)
        self._ids, self._costs = np.array(ids), np.array(costs)

    def _lattice(self, codes: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
        """All pieces in the words: start, length, id and cost. ``left``: characters from each place to its word's end."""
        at, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in range(1, self.longest + 1):
            key = (node << CODE_BITS) | codes[at + length - 1]
            step = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            on = self._keys[step] == key
            at, step = at[on], step[on]
            whole = self._ids[step] >= 0
            found.append((at[whole], np.full(whole.sum(), length), self._ids[step[whole]], self._costs[step[whole]]))
            more = left[at] > length
            at, node = at[more], self._next[step[more]]
        return [np.concatenate(column) for column in zip(*found, strict=True)]

    def viterbi(self, words: list[str]) -> list[Best]:
        """The cheapest segmentation of many words at once; no word may be empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(codes))
        depth = np.repeat(sizes, sizes) - left
        start, length, ids, costs = self._lattice(codes, left)
        # A word of n characters has n + 1 places, so its places begin one later for each word before it.
        word = np.repeat(np.arange(len(words)), sizes)
        start_place = start + word[start]
        end_place = start_place + length
        order = np.argsort((depth[start] + length).astype(np.int32), kind="stable")
        start_place, end_place, ids, costs = start_place[order], end_place[order], ids[order], costs[order]
        bounds = np.cumsum(np.bincount((depth[start] + length)[order], minlength=1))
        places = len(codes) + len(words)
        best, via, gap = np.full(places, inf), np.full(places, -1), np.full(places, inf)
        best[ends - sizes + np.arange(len(words))] = 0
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            to, cost = end_place[a:b], best[start_place[a:b]] + costs[a:b]
            np.minimum.at(best, to, cost)
            cheapest = np.flatnonzero(cost == best[to])
            via[to[cheapest]] = a + cheapest
            others = via[to] != np.arange(a, b)
            with np.errstate(invalid="ignore"):
                np.fmin.at(gap, to[others], cost[others] - best[to[others]])
        here, alive, extra, steps = ends + np.arange(len(words)), np.arange(len(words)), np.full(len(words), inf), []
        total = best[here]
        alive = alive[np.isfinite(total)]
        here = here[alive]
        first = ends - sizes + np.arange(len(words))
        while len(alive):
            extra[alive] = np.minimum(extra[alive], gap[here])
            edge = via[here]
            steps.append((alive, ids[edge]))
            here = start_place[edge]
            more = here != first[alive]
            alive, here = alive[more], here[more]
        owner = np.concatenate([s[0] for s in steps[::-1]] or [np.zeros(0, np.int64)])
        flat = np.concatenate([s[1] for s in steps[::-1]] or [np.zeros(0, np.int64)])
        flat = flat[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
        found = [(flat[a:b], c, g) for a, b, c, g in zip(cuts, cuts[1:], total.tolist(), extra.tolist(), strict=False)]
        for k in np.flatnonzero(~np.isfinite(total)):  # a character that only bytes can spell
            ways = self.segment(words[k], 2)
            found[k] = (np.array(ways[0][1], "<i4").tobytes(), ways[0][0], ways[1][0] - ways[0][0] if len(ways) > 1 else inf)
        return found

    def segment(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` cheapest segmentations (cost, ids) of ``word``.

        Forward Viterbi scores give the cheapest way to each place. They are the exact cost of what remains when the
        search then runs backward from the end, so it reaches the start with the best segmentation, then the next.
        """
        size = len(word)
        best = [0.0] + [inf] * size
        into: list[list] = [[] for _ in range(size + 1)]
        for i in range(size):
            for j in range(i + 1, min(size, i + self.longest) + 1):
                if piece := self.pieces.get(word[i:j]):
                    into[j].append((i, (piece[0],), piece[1]))
                    best[j] = min(best[j], best[i] + piece[1])
            if word[i] not in self.pieces:
                spelled = tuple(self.bytes[b] for b in word[i].encode("utf-8", "replace"))
                into[i + 1].append((i, spelled, self.byte_cost * len(spelled)))
                best[i + 1] = min(best[i + 1], best[i] + self.byte_cost * len(spelled))
        found, order = [], 0
        heap: list[tuple] = [(best[size], 0, size, 0.0, ())]
        while heap and len(found) < n:
            total, _, at, behind, path = heappop(heap)
            if not at:
                found.append((total, path))
            for i, ids, cost in into[at]:
                order += 1
                heappush(heap, (behind + cost + best[i], order, i, behind + cost, ids + path))
        return found

    def words(self, text: str) -> list[str]:
        """``text``, with a space put before it, cut before every run of spaces, each part without its first space: no
        piece reaches across the cuts."""
        parts = text.split(" ")
        if "" not in parts:
            return parts
        words, run = [], 0
        for part in parts:
            if part:
                words.append(" " * run + part)
                run = 0
            else:
                run += 1
        return words + [" " * (run - 1)] * (run > 0)

    def learn(self, words: set[str]) -> None:
        """Segment the words that aren't known yet; forget earlier ones when they become too many."""
        new = [word for word in words if word not in self._known]
        if len(self._known) + len(new) > WORDS_KEPT:
            self._known.clear()
            new = list(words)
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            self._known.update(zip(some, self.viterbi([" " + word for word in some]), strict=True))

    def _other_choices(self, word: str, best: bytes, n: int) -> list[tuple[float, bytes]]:
        """The next ``n`` segmentations of ``word`` after ``best``: how much more they cost, and their ids."""
        ways = [(cost, np.array(ids, "<i4").tobytes()) for cost, ids in self.segment(" " + word, n + 1)]
        return [(max(0.0, cost - ways[0][0]), ids) for cost, ids in ways if ids != best][:n]

    def encode(self, text: str, n: int) -> tuple[np.ndarray, float, list[tuple[float, list[Change]]]]:
        """The cheapest segmentation of a whole text (ids, cost) and the next ones, ``n`` in all; an empty text has no ids.

        Words are independent, so the next best texts change only words whose second choice costs least more. They are
        given by their cost and those changes, the last place first.
        """
        if not text:
            return np.zeros(0, np.int32), 0.0, []
        words = self.words(text)
        try:
            ways = [self._known[word] for word in words]
        except KeyError:
            self.learn(set(words))
            ways = [self._known[word] for word in words]
        ids, costs, gaps = zip(*ways, strict=True)
        cost, texts = sum(costs), [(0.0, ())]
        for gap, k in nsmallest(n - 1, zip(gaps, range(len(gaps)), strict=True)):
            if gap < inf:
                choices = self._choices(words[k], ids[k], n - 1)
                more = [(extra + other, (*changes, (k, changed))) for extra, changes in texts for other, changed in choices]
                texts = nsmallest(n, texts + more)
        places = [0, *accumulate(map(len, ids))]
        others = [
            (cost + extra, [(places[k] // 4, len(ids[k]) // 4, changed) for k, changed in sorted(changes, reverse=True)])
            for extra, changes in texts[1:]
        ]
        return np.frombuffer(b"".join(ids), "<i4"), cost, others

    def decode(self, ids: np.ndarray) -> str:
        """The text of which ``ids`` are a segmentation."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


def _lists(sizes: list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _id_lists(arrays: list[np.ndarray]) -> pa.Array:
    return _lists([*map(len, arrays)], pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def _changed(ids: Column, changes: Column) -> Column:
    """``ids`` after the changes, which come with the last place first."""
    return F.aggregate(
        changes, ids,
        lambda now, c: F.concat(F.slice(now, F.lit(1), c["at"]), c["ids"], F.slice(now, c["at"] + c["dropped"] + 1, F.size(now))),
    )


def encode_texts(docs: DataFrame, model_path: str, ways: int = 2) -> DataFrame:
    """``docs`` with the struct column ``pieces`` (replacing one of that name): its texts as ids of the model's pieces.

    The fields are ``ids`` and ``cost``, the most probable segmentation and its negative log probability; ``others``,
    the next best ones, up to ``ways`` in all; ``round_trip``, whether decoding ``ids`` gives the text again; and
    ``next_best``, the same as ``others`` in little space: each one's cost and its changes to ``ids`` (from place ``at``,
    counted from 0, ``dropped`` ids give way to others), to be made in their order. NULL counts as empty text, which has
    no ids and costs 0. ``model_path`` must be readable on every machine.
    """

    @F.arrow_udf(
        "struct<ids:array<int>,cost:double,round_trip:boolean,"
        "next_best:array<struct<cost:double,changes:array<struct<at:int,dropped:int,ids:array<int>>>>>>"
    )
    def encoded(texts: pa.Array) -> pa.Array:
        model = load_pieces(model_path)
        found, same = [], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text or "" for text in texts[start : start + TEXTS_AT_ONCE].to_pylist()]
            model.learn({word for text in some if text for word in model.words(text)})
            for text in some:
                found.append(model.encode(text, ways))
                same.append(model.decode(found[-1][0]) == text)
        others = [way for _, _, more in found for way in more]
        changes = [change for _, some in others for change in some]
        change = pa.StructArray.from_arrays(
            [
                pa.array([at for at, _, _ in changes], pa.int32()),
                pa.array([dropped for _, dropped, _ in changes], pa.int32()),
                _id_lists([np.frombuffer(ids, "<i4") for _, _, ids in changes]),
            ],
            names=["at", "dropped", "ids"],
        )
        other = pa.StructArray.from_arrays(
            [pa.array([cost for cost, _ in others], pa.float64()), _lists([len(some) for _, some in others], change)], names=["cost", "changes"]
        )
        columns = [
            _id_lists([ids for ids, _, _ in found]),
            pa.array([cost for _, cost, _ in found], pa.float64()),
            pa.array(same, pa.bool_()),
            _lists([len(more) for _, _, more in found], other),
        ]
        return pa.StructArray.from_arrays(columns, names=["ids", "cost", "round_trip", "next_best"])

    pieces = F.col("pieces")
    others = F.transform(pieces["next_best"], lambda way: F.struct(way["cost"], _changed(pieces["ids"], way["changes"]).alias("ids")))
    return docs.withColumn("pieces", encoded(docs["text"])).withColumn("pieces", pieces.withField("others", others))
