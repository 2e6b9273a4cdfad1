"""Word keys, the merge automaton, and packing."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import awkward, documents, prose
from voxdesk.llm.packing import pack_documents, plan_patterns
from voxdesk.llm.tokenization import MergeAutomaton, token_digests
from voxdesk.llm.words import split_words


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_words_match_a_regular_expression():
    draw = random.Random(2)
    texts = ["".join(draw.choice("aAbé \n\t\x0bz\x1c") for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    texts += [None, "", " ", "x" * 2_500_000 + " yy"]
    words = split_words(pa.array(texts))
    want = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert words.counts.tolist() == [len(w) for w in want]
    flat = [w for ws in want for w in ws]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)] == flat
    keys = {}
    for key, word in zip(words.keys.tolist(), flat):
        assert keys.setdefault(word, key) == key
    assert len(set(keys.values())) == len(keys)


def test_words_of_a_slice_and_of_nothing():
    texts = pa.array(["a b", None, "c", "d e f"])
    assert split_words(texts[1:]).counts.tolist() == [0, 1, 3]
    assert len(split_words(pa.array([], pa.string())).keys) == 0


def test_automaton_equals_the_library(tokenizer_file):
    automaton, library = MergeAutomaton(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    draw = random.Random(1)
    letters = "aaabbthe  inréèİΣσς'’s!?.,-_09²½Ⅳ\n\t\x1c\x85\xa0漢字😀é̀ﬁÅ<|>𝔸"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(5000)]
    texts += ["a" * 3000, "!" * 5000, "the <|endoftext|>end<|startoftext|> x", "", "thththananan" * 50]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == want
        assert automaton.decode(want) == library.decode(want, skip_special_tokens=False)


def test_digests_of_awkward_rows(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    docs = awkward(spark)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert Counter(want) == Counter(map(tuple, token_digests(docs, tokenizer_file).collect()))
    assert token_digests(docs.limit(0), tokenizer_file).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(512, rng.lognormal(4, 1.3, 3000).astype(int) + 1).tolist()
    placed = Counter()
    sequences = 0
    for alike, pattern in plan_patterns(Counter(lengths), 512):
        assert sum(pattern) <= 512 and alike > 0
        assert sum(3 * n > 512 for n in pattern) <= 2
        sequences += alike
        for n in pattern:
            placed[n] += alike
    assert placed == Counter(lengths)
    assert sequences <= 1.02 * sum(lengths) / 512 + 1


def test_plan_of_nothing_and_of_ties():
    assert plan_patterns({}, 8) == []
    assert sum(n for n, _ in plan_patterns({4: 7}, 8)) == 4
    with pytest.raises(ValueError):
        plan_patterns({9: 1}, 8)


def test_packing_is_gapless_and_keeps_every_token(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    docs = awkward(spark).unionByName(documents(spark, [(100 + i, prose(i * 7 % 90, i)) for i in range(80)]))
    pieces = pack_documents(docs, tokenizer_file, capacity=256).toPandas()
    for _, members in pieces.groupby("sequence_id"):
        members = members.sort_values("offset")
        assert members["offset"].tolist() == [0, *members["length"].cumsum()[:-1]]
        assert members["length"].sum() <= 256
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in pieces.itertuples())
    want = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.where("doc_id > 1").collect()}
    for doc_id, members in pieces[pieces["doc_id"] > 1].groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in members.sort_values("piece")["ids"]])
        assert ids.tolist() == want[doc_id]
    assert len(pieces[pieces["doc_id"] == 1]) == 2
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0
