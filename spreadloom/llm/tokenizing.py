"""Tokenizer files and the encoders built from them on executors."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from spreadloom.llm.arrays import lengths_to_offsets, pack, unpack
from spreadloom.llm.texts import cache_per_worker
from spreadloom.llm.words import Words

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_SIZE = 512
_REMEMBERED_BYTES = 48 << 20


class TokenizerFile:
    """A Hugging Face ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    A relative name is resolved against ``$TOKENIZER_DIR``. The contents are broadcast, so executors
    do not need a copy of the file. ``by_word`` declares that the tokenizer discards whitespace and
    encodes each word independently, so each distinct word only needs to be encoded once.
    """

    def __init__(self, name: str, by_word: bool = False) -> None:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        self.library = _LIBRARIES[path.suffix]
        self.by_word = by_word
        self.definition = path.read_bytes()
        if by_word and not Encoder(self.library, self.definition).ignores_white_space():
            raise ValueError(f"{name} encodes white space, so it cannot work by word")

    @property
    def version(self) -> str:
        """A digest of the file and the library version, which together determine the tokens."""
        library_version = json.dumps([self.library, version(self.library)]).encode()
        return hashlib.sha256(library_version + self.definition).hexdigest()

    def for_tasks(self, spark: SparkSession) -> Callable[[], Encoder]:
        encoder_cls = WordEncoder if self.by_word else Encoder
        return cache_per_worker(spark, encoder_cls, self.library, self.definition)


class Encoder:
    """Encodes full texts without added special tokens, truncation or padding."""

    def __init__(self, library: str, definition: bytes) -> None:
        if library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self._ids_of = lambda texts: processor.encode(texts, num_threads=1)
            max_token_id = processor.vocab_size() - 1
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids_of = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            max_token_id = max(tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        ids, lengths = [np.zeros(0, self.dtype)], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encoded = self._ids_of([text.decode(errors="replace") for text in batch])
            ids.append(np.fromiter(chain.from_iterable(encoded), self.dtype))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def ignores_white_space(self) -> bool:
        """Spot-check that word-by-word encoding matches full-text encoding, as ``by_word`` requires."""
        text = " One\ttwo,  three.\r\n\nfour's 56 "
        text_ids, *word_ids = self._ids_of([text, *text.split()])
        return text_ids == list(chain.from_iterable(word_ids))


class WordEncoder(Encoder):
    """Caches token ids per word. When the cache is full, only the current batch's words are kept."""

    def __init__(self, library: str, definition: bytes) -> None:
        super().__init__(library, definition)
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        dict_encoded = words.spellings().dictionary_encode()
        ids, offsets = unpack(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices), self.dtype
        )
        return ids, offsets[words.offsets]

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids of ``unique_words``, encoding and caching any misses."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, pack(*Encoder.encode(self, new_words))]
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = unique_words, ids
        return ids
