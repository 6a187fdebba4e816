import json
import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tapelake.llm.chat import MARKERS
from tapelake.llm.offset_codecs import ByteCodec, Codec, open_codec

TEXT_FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    "'s",
    "'ll",
    "word",
    "12",
    "é",
    "語",
    "😀",
]

texts = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codecs(tokenizer_file):
    return open_codec(str(tokenizer_file), MARKERS), Codec(
        tokenizer_file.read_text(encoding="utf-8"), MARKERS
    )


@settings(deadline=None, max_examples=500)
@given(text=texts)
@example(text="")
@example(text="ab" * 2047 + " " * 4095 + "x")
@example(text="start " + "ab" * 200_000)
@example(text="start" + " " * 1_100_000 + "end")
def test_byte_codec_matches_generic_codec_ids_and_offsets(codecs, text):
    byte_codec, generic_codec = codecs
    assert isinstance(byte_codec, ByteCodec)
    ids, offsets = (array.tolist() for array in byte_codec.encode(text))
    assert [ids, offsets] == [array.tolist() for array in generic_codec.encode(text)]
    assert byte_codec.decode(ids) == generic_codec.decode(ids) == text


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(normalizer={"type": "Lowercase"}),
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config["pre_tokenizer"].update(use_regex=False),
        lambda config: config["model"]["merges"].reverse(),
    ],
)
def test_unsupported_tokenizer_config_falls_back_to_generic_codec(
    tokenizer_file, tmp_path, change
):
    config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    assert not isinstance(
        open_codec(str(tmp_path / "changed.json"), MARKERS), ByteCodec
    )
