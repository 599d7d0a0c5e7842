import base64
import hashlib
import os
import random

import pytest
import regex
import tiktoken

from shopwright.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [
    "",
    " ",
    "  \n",
    "it's 'she'll' we'd've I'M x's's ''s .'s '",
    " 's  're\n'll \t'd 12's 'r 'v 'l",
    "a  b \n\n c d　 e\x1cf\x85g ",
    "é ñandú 😀😀 12½³ ٣٤ 日本語テキスト",
    "\0a\0 \0",
    "x" * 5000 + "!?" * 3000 + " " * 700,
]


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    rng = random.Random(3)
    signs = [*"  \n\t''''sstrevmlld.,!aZé1²日 ", " '", "'s", "'ll", "  ", "the", "ation"]
    return ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(n)]


def test_words_match_the_pattern():
    texts = ODD + random_texts(4000)
    table = byte_bpe._character_classes()
    for text, starts in zip(texts, byte_bpe.word_starts(texts, table), strict=True):
        assert starts.tolist() == [m.start() for m in regex.finditer(byte_bpe.PATTERN, text)], text


def test_ids_match_and_decode(reference):
    bpe = byte_bpe.ByteBpe(PATH)
    rng = random.Random(4)
    long_words = ["".join(rng.choices("abcdeétion", k=rng.randrange(65, 400))) for _ in range(50)]
    texts = ODD + random_texts(500) + long_words
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text)
        assert bpe.written(ids) == ",".join(map(str, ids)).encode()
        assert bpe.decode(ids) == text.encode()


def test_documents(spark, reference):
    texts = [None, *ODD, *ODD]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(docs, PATH).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(docs.limit(0), PATH).count() == 0
