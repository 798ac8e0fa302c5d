"""Turning batches of texts into token ids with the ``tokenizers`` library, inside a task."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchspark.errors import InputError
from matchspark.llm.words import RaggedArray, TokenizedTexts

# When a worker knows more words than this, it forgets the later half, which holds the rarer ones.
_MAX_KNOWN_WORDS = 2**21

# The library's results are large objects, so only so many are alive at a time.
_TEXTS_PER_CALL = 256


class TokenEncoder:
    """Encodes whole texts without special tokens and ends each with ``end_id``.

    Many tokenizers drop white space and never join what it separates. For those, ``by_word`` gives the same
    ids several times faster, because a worker then encodes each distinct word only once.
    """

    def __init__(self, definition: str, end_id: int, by_word: bool = False):
        """Take the content of a tokenizer's JSON file.

        Raises:
            InputError: If ``by_word`` is asked of a tokenizer to which white space matters.
        """
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._known_words, self._known_ids = pa.array(
            [], pa.large_string()
        ), self._encode_each([])
        sample = " It's 42,\tmore or  less.\r\n\vThe\fend "
        if by_word and not np.array_equal(
            self._encode_each([sample]).values, self._encode_each(sample.split()).values
        ):
            raise InputError(
                "This tokenizer encodes white space, so it cannot be applied word by word."
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Each text's ids. A null text has only the end id."""
        if self._by_word:
            words = TokenizedTexts.of(texts)
            by_word = self._ids_of_words(words.vocabulary.cast(pa.large_string())).take(
                words.codes.values
            )
            ids = RaggedArray(by_word.values, by_word.offsets[words.codes.offsets])
        else:
            ids = self._encode_each(pc.fill_null(texts, "").to_pylist())
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.sizes + 1
        )

    def _ids_of_words(self, words: pa.Array) -> RaggedArray:
        if len(self._known_words) > _MAX_KNOWN_WORDS:
            self._known_words = self._known_words[: _MAX_KNOWN_WORDS // 2]
            self._known_ids = self._known_ids.take(np.arange(len(self._known_words)))
        # Known words are looked up among the batch's, which needs the smaller hash table.
        found = pc.fill_null(pc.index_in(self._known_words, words), -1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new_words = words.filter(places < 0)
        new_ids = self._encode_each(new_words.to_numpy(zero_copy_only=False).tolist())
        places[places < 0] = len(self._known_words) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        values, offsets = self._known_ids
        self._known_ids = RaggedArray(
            np.append(values, new_ids.values),
            np.append(offsets, len(values) + new_ids.offsets[1:]),
        )
        return self._known_ids.take(places)

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        values, sizes = [np.empty(0, self.id_type)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            ids = [encoding.ids for encoding in some]
            values.append(np.fromiter(chain.from_iterable(ids), self.id_type))
            sizes += map(len, ids)
        return RaggedArray.of_sizes(np.concatenate(values), np.array(sizes, np.int64))
