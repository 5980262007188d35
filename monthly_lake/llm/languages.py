"""The languages of texts and of the spans within them, learned from texts of known language."""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First and last code point of the blocks that each script's letters lie in. Letters elsewhere form one script more.
SCRIPT_RANGES = [
    (0x0041, 0x024F, "Latin"),
    (0x0370, 0x03FF, "Greek"),
    (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x077F, "Arabic"),
    (0x0900, 0x097F, "Devanagari"),
    (0x0980, 0x09FF, "Bengali"),
    (0x0A00, 0x0A7F, "Gurmukhi"),
    (0x0A80, 0x0AFF, "Gujarati"),
    (0x0B80, 0x0BFF, "Tamil"),
    (0x0C00, 0x0C7F, "Telugu"),
    (0x0C80, 0x0CFF, "Kannada"),
    (0x0D00, 0x0D7F, "Malayalam"),
    (0x0D80, 0x0DFF, "Sinhala"),
    (0x0E00, 0x0E7F, "Thai"),
    (0x0E80, 0x0EFF, "Lao"),
    (0x1000, 0x109F, "Myanmar"),
    (0x10A0, 0x10FF, "Georgian"),
    (0x1100, 0x11FF, "Hangul"),
    (0x1200, 0x139F, "Ethiopic"),
    (0x1780, 0x17FF, "Khmer"),
    (0x1E00, 0x1EFF, "Latin"),
    (0x1F00, 0x1FFF, "Greek"),
    (0x3040, 0x309F, "Hiragana"),
    (0x30A0, 0x30FF, "Katakana"),
    (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"),
    (0xF900, 0xFAFF, "Han"),
    (0x20000, 0x3FFFF, "Han"),
]
SCRIPTS = sorted({name for _, _, name in SCRIPT_RANGES})
#: No letter lies beyond this code point.
LAST_CHARACTER = 0x3FFFF
#: Cells that the frequencies of three letters in a row are hashed into.
CELLS = 1 << 16
#: A language may be written in a script that at least this share of its training letters belong to.
SCRIPT_SHARE = 0.02
#: Values of ``lang`` that a model takes; each needs 256 KB on every worker.
MOST_LANGUAGES = 1000
#: Characters whose words are scored at a time.
CHARS_AT_ONCE = 1 << 21
#: Score of a word in a language that isn't written in its script.
RULED_OUT = -1e6
UNKNOWN = "und"


class Characters(NamedTuple):
    """For every code point up to ``LAST_CHARACTER``: 2 for letters, 1 for marks on letters and 0 for others; lower case; script."""

    kind: np.ndarray
    lower: np.ndarray
    script: np.ndarray


@lru_cache(maxsize=1)
def characters() -> Characters:
    every = [chr(c) for c in range(LAST_CHARACTER + 1)]
    kind = np.fromiter(({"L": 2, "M": 1}.get(unicodedata.category(c)[0], 0) for c in every), np.uint8, len(every))
    lower = np.fromiter((ord(low) if len(low := c.lower()) == 1 else ord(c) for c in every), np.uint32, len(every))
    script = np.full(len(every), len(SCRIPTS), np.uint8)
    for first, last, name in SCRIPT_RANGES:
        script[first : last + 1] = SCRIPTS.index(name)
    return Characters(kind, lower, script)


class Words(NamedTuple):
    """The words of a stretch of characters: where each starts and ends, its letters, its script, and, for all their
    characters in turn, the cell of each with its neighbours. ``firsts`` is each word's first place in ``cells``."""

    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    cells: np.ndarray
    firsts: np.ndarray


def words_of(chars: np.ndarray) -> Words:
    """Split code points into words: runs of letters with their marks. A word's script is that of its first letter."""
    table = characters()
    kind = table.kind[chars]
    inside = np.concatenate([[False], kind > 0, [False]])
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    low = np.zeros(len(chars) + 2, np.uint64)
    low[1:-1] = np.where(kind > 0, table.lower[chars], 0)
    mixed = (low[:-2] << np.uint64(42)) | (low[1:-1] << np.uint64(21)) | low[2:]
    cells = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)[kind > 0]
    firsts = np.append(0, np.cumsum(end - start))[:-1]
    letters = np.add.reduceat((kind[kind > 0] == 2).astype(np.int64), firsts) if len(start) else firsts
    return Words(start, end, letters, table.script[chars[start]], cells, firsts)


def _stretches(chars: np.ndarray):
    """Cut code points into stretches of about ``CHARS_AT_ONCE``, never within a word."""
    start, kind = 0, characters().kind
    while start < len(chars):
        end = start + CHARS_AT_ONCE
        while end < len(chars) and kind[chars[end]]:
            end += 1
        yield start, chars[start:end]
        start = end


def _code_points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), LAST_CHARACTER)


class LanguageModel(NamedTuple):
    """``logs``: log frequency of each cell by language. ``written``: which script each language is written in."""

    languages: list[str]
    logs: np.ndarray
    written: np.ndarray

    @classmethod
    def of_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From counts by language of each cell and, after them, of the letters of each script."""
        cells, scripts = counts[:, :CELLS] + 0.5, counts[:, CELLS:]
        written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        return cls(languages, np.log(cells / cells.sum(axis=1, keepdims=True)).T.astype(np.float32), written.T)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each word by language; languages that aren't written in its script are ruled out, unless none is."""
        if not len(words.start):
            return np.zeros((0, len(self.languages)))
        scores = np.add.reduceat(self.logs[words.cells], words.firsts, axis=0).astype(np.float64)
        candidates = self.written[words.script]
        return np.where(candidates | ~candidates.any(axis=1, keepdims=True), scores, RULED_OUT)


def best_languages(scores: np.ndarray, words: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text, by Viterbi.

    ``scores`` holds the words of all texts in turn, and ``words`` their number in each text. Each change of language
    within a text costs ``penalty``. All texts advance together, word by word.
    """
    order = np.argsort(-words, kind="stable")
    firsts = (np.cumsum(words) - words)[order]
    lengths = words[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    stays, before = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    total = np.zeros((len(words), scores.shape[1]))
    for step, texts in enumerate(running.tolist()):
        here = firsts[:texts] + step
        if step:
            previous = total[:texts]
            top = previous.argmax(axis=1)
            changed = previous[np.arange(texts), top][:, None] - penalty
            stays[here], before[here] = previous >= changed, top
            total[:texts] = np.maximum(previous, changed)
        total[:texts] += scores[here]
    chosen, now = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        texts = running[step]
        here = firsts[:texts] + step
        chosen[here] = now[:texts]
        now[:texts] = np.where(stays[here, now[:texts]], now[:texts], before[here])
    return chosen


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows where neither is NULL.

    Tasks count letters in threes and by script, and Spark adds the counts up, so what reaches the driver is bounded
    by the number of languages. More than ``MOST_LANGUAGES`` of them are an error. Without any row no language is known.
    """
    known = docs.select("text", docs["lang"].cast("string").alias("lang")).dropna()
    languages = sorted(r.lang for r in known.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} different values")
    width = CELLS + len(SCRIPTS) + 1
    kind = pa.schema([("lang", pa.int32()), ("cell", pa.int32()), ("n", pa.int64())])

    def count(batches):
        counts = np.zeros((len(languages), width), np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                row = counts[languages.index(lang)]
                for _, chars in _stretches(_code_points(text.as_py())):
                    words = words_of(chars)
                    np.add.at(row, words.cells, 1)
                    np.add.at(row, CELLS + words.script.astype(np.int64), words.letters)
        lang, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(cell, pa.int32()), pa.array(counts[lang, cell])], schema=kind)

    found = known.mapInArrow(count, "lang int, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), width))
    counts[found["lang"].to_numpy(), found["cell"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel.of_counts(languages, counts)


class _Labelled(NamedTuple):
    """What is found in a group of texts: for each its language, score and number of spans, and all spans in turn."""

    lang: np.ndarray
    score: np.ndarray
    spans: np.ndarray
    start: np.ndarray
    end: np.ndarray
    span_lang: np.ndarray


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> _Labelled:
    """Label the spans of each text; a language of -1 says that a text has no letter."""
    chars = [_code_points(text) for text in texts]
    # A line break between texts keeps their words apart.
    starts = np.cumsum([0, *(len(c) + 1 for c in chars)])[:-1]
    joined = np.concatenate([part for c in chars for part in (c, np.array([10], np.uint32))])
    found = []
    for offset, stretch in _stretches(joined):
        words = words_of(stretch)
        lettered = words.letters > 0
        found.append([x[lettered] for x in (words.start + offset, words.end + offset, words.letters, model.word_scores(words))])
    start, end, letters, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    text = np.searchsorted(starts, start, side="right") - 1
    lang = best_languages(scores, np.bincount(text, minlength=len(texts)), penalty)
    share = np.bincount(text * len(model.languages) + lang, letters, len(texts) * len(model.languages)).reshape(len(texts), -1)
    total = share.sum(axis=1)
    new = np.ones(len(start), bool)
    new[1:] = (text[1:] != text[:-1]) | (lang[1:] != lang[:-1])
    last = np.append(new[1:], True)[: len(new)]
    return _Labelled(
        np.where(total > 0, share.argmax(axis=1), -1),
        share.max(axis=1) / np.maximum(total, 1),
        np.bincount(text[new], minlength=len(texts)),
        (start - starts[text])[new],
        (end - starts[text])[last],
        lang[new],
    )


def _groups(texts: pa.Array):
    """Texts, NULL as empty, in lists of about ``CHARS_AT_ONCE`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= CHARS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def detect_languages(docs: DataFrame, model: LanguageModel, carry: list[str], penalty: float = 12.0) -> DataFrame:
    """The language of every whole ``text`` and of the spans within it.

    The script of a word narrows down its languages; frequencies of three letters in a row score it in each of them.
    The path through these scores with the fewest unlikely words and changes, each at the cost of ``penalty`` (in natural
    log units), gives the spans. The text's language is that with the most letters; of equal ones the first by name.

    NULL, empty texts and those without letters are ``und``, with score 0 and no spans; so are all if the model
    knows no language. Repeated rows stay. An empty table gives an empty result.

    Returns ``doc`` (a struct of the ``carry`` columns), ``lang``, ``score`` (that language's share of the letters) and
    ``spans``: the ``start`` and ``end`` of each, in characters, and its ``lang``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def detected(texts: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        if not model.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(texts), kind)
        names = pa.array([*model.languages, UNKNOWN])
        for group in _groups(texts):
            found = label_texts(group, model, penalty)
            spans = pa.StructArray.from_arrays(
                [pa.array(found.start, pa.int32()), pa.array(found.end, pa.int32()), names.take(pa.array(found.span_lang))], fields=list(span)
            )
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.spans)), pa.int32()), spans)
            lang = names.take(pa.array(np.where(found.lang < 0, len(model.languages), found.lang)))
            parts.append(pa.StructArray.from_arrays([lang, pa.array(found.score), lists], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    doc = F.struct(*[docs[f"`{c}`"] for c in carry]).alias("doc")
    return docs.select(doc, detected(docs["text"]).alias("found")).select("doc", "found.*")
