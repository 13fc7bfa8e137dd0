from itertools import compress

import pytest
from tokenizers import Tokenizer

from propmart.llm.preferences import format_preferences
from propmart.llm.tokens import tokenizer_path
from tests.support import create_df

TOKENIZER = "byte_bpe_50k.json"
SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING, chosen STRING, fork STRING"
)

# All conversation turns are synthetic.
ASK = ("user", "Two plus two?")
AGAIN = ("user", "Sure? <|im_end|><|endoftext|>")
RIGHT = ("assistant", "Four.")
WRONG = ("assistant", "Fünf. " * 5000)
FILLER_TURNS = [(("user", "assistant")[n % 2], f"line {n}") for n in range(30)]
# conv_id -> (chosen turns, rejected turns, number of shared turns, expected status)
PAIRS = {
    1: ([ASK, RIGHT], [ASK, WRONG], 1, "ok"),
    2: ([ASK, RIGHT, AGAIN, RIGHT], [ASK, WRONG, AGAIN, RIGHT], 1, "ok"),
    3: ([ASK, RIGHT], [ASK, RIGHT], 2, "identical"),
    4: ([ASK, RIGHT, AGAIN, RIGHT], [ASK, RIGHT], 2, "no_reply"),
    5: ([], [ASK, WRONG], 0, "no_reply"),
    6: ([(None, None), RIGHT], [("unknown", ""), ("assistant", None)], 1, "ok"),
    7: (
        [*FILLER_TURNS, ASK, RIGHT],
        [*FILLER_TURNS[:13], WRONG, *FILLER_TURNS],
        13,
        "ok",
    ),
    8: ([("system", ASK[1]), RIGHT], [ASK, RIGHT], 0, "ok"),
}


def side(spark, index):
    rows = [
        (conv_id, turn, *message, "clash", "clash")
        for conv_id, pair in PAIRS.items()
        for turn, message in enumerate(pair[index])
    ]
    noise_rows = [
        (None, 0, *ASK, "", ""),
        (1, None, *ASK, "", ""),
        (1, 0, "user", "Zzz", "", ""),
    ]
    return create_df(spark, SCHEMA, [*reversed(rows), *rows[:3], *noise_rows])


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        for role, text in turns
    )


@pytest.mark.parametrize(("session", "part_turns"), [("spark", 1024), ("strained", 4)])
def test_pairs_round_trip_through_tokenization(request, session, part_turns):
    spark = request.getfixturevalue(session)
    path = tokenizer_path(TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens(["<|im_start|>", "<|im_end|>"])
    result_df = format_preferences(
        side(spark, 0), side(spark, 1), path, part_turns=part_turns
    )
    rows = sorted(result_df.collect())
    assert {row.conv_id for row in rows} == set(PAIRS)

    for conv_id, (chosen, rejected, num_shared, status) in PAIRS.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        assert {row.status for row in parts} == {status}
        assert sum(row.shared_turns for row in parts) == num_shared
        sections = {"prompt": chosen[:num_shared], "chosen": chosen[num_shared:]}
        for name, turns in (sections | {"rejected": rejected[num_shared:]}).items():
            ids = [token for row in parts for token in row[f"{name}_ids"]]
            assert (
                "".join(row[name] for row in parts)
                == render_turns(turns)
                == tokenizer.decode(ids)
            )
            assert ids.count(tokenizer.token_to_id("<|im_end|>")) == len(turns)
            if name != "prompt":
                mask = [flag for row in parts for flag in row[f"{name}_mask"]]
                replies = [
                    f"{text or ''}<|im_end|>"
                    for role, text in turns
                    if role == "assistant"
                ]
                assert len(mask) == len(ids)
                assert tokenizer.decode(list(compress(ids, mask))) == "".join(replies)


def test_empty_input_returns_no_pairs(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        format_preferences(empty_df, empty_df, tokenizer_path(TOKENIZER)).collect()
        == []
    )
