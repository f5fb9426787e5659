import hashlib
import os
import re
import zlib

import pytest

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="session")
def words():
    """Lower-cased words by their definition, as text."""
    return lambda text: WORDS.findall((text or "").translate(UPPER))


@pytest.fixture(scope="session")
def sha():
    return lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="session")
def crc():
    return zlib.crc32


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: missing, empty, tiny and long texts, equal texts, other scripts, clashing columns."""
    long = " ".join(f"word{i % 977} The Ärger {i}" for i in range(6000))
    texts = [
        None, "", " \n\t ", "a", "Released under the MIT License.", "Released under the MIT License.", long, long + " end",
        "x  y   z \n\n  w ", "<|endoftext|> a  <|endoftext|>", "Σας ΟΔΟΣ 'tis we're", "naïve\u00a0café \x1c tab\tbed e\u0301 \u0301x", "1 2 3 4 5 6 7 8 9 0 " * 12,
    ]
    rows = [(i * 3, t, None if i % 2 else "en", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string, length int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")
