"""Token ids of a corpus, written to packed files in the order of its documents and read back."""

from __future__ import annotations

import uuid
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from monthly_lake.llm.staging import new_folder, staged
from monthly_lake.llm.token_files import TokenFileWriter, ids_checksum, read_documents
from monthly_lake.sources.landing import filesystem

#: Different words whose ids a task remembers.
WORDS_KEPT = 1_200_000
#: All ASCII signs but the apostrophe, which some tokenizers join with the letters after it.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: The letters of ASCII and Latin-1 from A to \u00ff, and the bytes that UTF-8 writes them with.
PLAIN_LETTERS = [c for c in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]) if c.isalpha()]
PLAIN_BYTES = bytes(set("".join(PLAIN_LETTERS).encode()))
#: Texts that are unpacked at a time, and documents in a batch of results.
TEXTS_AT_ONCE = 512


class WordIds(dict):
    """The ids of words, as bytes, each looked up when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, marks: set[bytes], signs_apart: bool):
        super().__init__()
        self._tokenizer, self._marks, self._signs_apart = tokenizer, marks, signs_apart
        if signs_apart:
            normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
            self._written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(normal(c))[0][0] for c in PLAIN_LETTERS}

    def __missing__(self, word: bytes) -> bytes:
        apart = self._signs_apart and not any(mark in word for mark in self._marks)
        core = word.rstrip(SIGNS) if apart else word
        if apart and not word.translate(None, PLAIN_BYTES):
            tokens = self._tokenizer.model.tokenize(word.decode().translate(self._written))
            ids = array("I", [token.id for token in tokens]).tobytes()
        elif len(core) < len(word) and core.decode()[-1:].lower().isalnum():  # of some letters, a mark is split off
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    That equals encoding whole texts for a tokenizer that drops white space before it splits a text. ``any_case`` says
    that the tokenizer lower-cases texts, so words that differ in the case of A-Z are remembered once. ``signs_apart``
    says that it splits runs of letters from all other signs, but for letters after an apostrophe. Then a word and the same one
    before a comma or full stop are encoded once.
    """

    def __init__(self, path: str, any_case: bool, signs_apart: bool):
        tokenizer = Tokenizer.from_file(path)
        # A special token is only one as it is written, so texts with the start of one keep their case.
        marks = {token.content.encode()[:2] for token in tokenizer.get_added_tokens_decoder().values()}
        self._known = WordIds(tokenizer, marks, signs_apart)
        self._keeps_case = (lambda text: any(mark in text for mark in marks)) if any_case else (lambda text: True)

    def encode(self, text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace")
        words = (data if self._keeps_case(data) else data.lower()).split()
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)
        if len(self._known) > WORDS_KEPT:
            recent = {word: self._known[word] for word in words}
            self._known.clear()
            self._known.update(recent)
        return ids


@lru_cache(maxsize=2)
def load_encoder(path: str, any_case: bool, signs_apart: bool) -> WordEncoder:
    return WordEncoder(path, any_case, signs_apart)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, any_case: bool = False, signs_apart: bool = False
) -> DataFrame:
    """Encode the texts and write their ids, each followed by ``end_id``, to files in ``folder``.

    Documents are in ascending order of ``doc_id`` (NULL first) across the files, ordered by ``part``, and within
    each; of equal ids, in that of their texts. NULL counts as empty text. A file takes what one task holds, so
    ``spark.sql.shuffle.partitions`` and the advisory partition size set the files' sizes. A task that runs again
    writes a file of another name, and only files of tasks that ended well are listed.

    Returns ``part``, ``path``, ``n_docs`` and ``n_tokens`` of each file. ``tokenizer_path`` must be readable on every
    machine; the tokenizer must drop white space. ``any_case`` and ``signs_apart`` save work for one that lower-cases texts
    and splits words from other signs (see ``WordEncoder``).
    """

    def write(batches):
        system, base = filesystem(folder)
        path = f"{base}/{uuid.uuid4().hex}.tokens"
        writer, documents, tokens = None, 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                if writer is None:
                    system.create_dir(base, recursive=True)
                    writer, encoder = TokenFileWriter(system, path), load_encoder(tokenizer_path, any_case, signs_apart)
                some = batch.slice(start, TEXTS_AT_ONCE)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text or "")
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                    documents, tokens = documents + 1, tokens + len(ids) + 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [documents], "n_tokens": [tokens]},
                schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long")
    return staged(files, "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the listed files themselves.

    ``start`` is the number of ids of all documents before it.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def batch_of(rows):
        return pa.RecordBatch.from_pylist([dict(zip(kind.names, row, strict=True)) for row in rows], schema=kind)

    def read(batches):
        system, _ = filesystem(folder)
        for batch in batches:
            for file in batch.to_pylist():
                at, rows = file["before"], []
                for doc_id, ids in read_documents(system, file["path"]):
                    rows.append((doc_id, at, len(ids), ids_checksum(ids)))
                    at += len(ids)
                    if len(rows) == TEXTS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    # One short row for each file: that list is small enough to number in one task.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return listed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, any_case: bool = False, signs_apart: bool = False
) -> DataFrame:
    """Write the corpus with ``write_token_files``, to a new folder unless one is given, and read it back."""
    folder = folder or new_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, end_id, folder, any_case, signs_apart), folder)
