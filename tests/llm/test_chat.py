"""Tests for chat formatting, using exact round trips and a reference loss mask computed per token.

All conversations are synthetic.
"""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortlab.llm import chat, queries, queries_sql
from cohortlab.llm.chat import ChatFormatter, digest_conversations
from cohortlab.llm.chat_template import ChatTemplate
from cohortlab.llm.pretokens import resolve_tokenizer_path
from cohortlab.llm.token_spans import SpanEncoder
from cohortlab.sources.tables import read_table, write_table
from tests.helpers import assert_same_table, rows, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<|endoftext|>",
    "<\\/turn>",
    "\\",
    "<",
    ">",
    "/turn",
    " ",
    "\n",
    "a",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def formatter():
    return ChatFormatter(resolve_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def tricky_turns():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        generate_text(rng, 30_000),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(150)),
    ]
    roles = rng.choices(
        ["assistant", "assistant", "user", "system", "</turn>", None], k=len(texts)
    )
    return [
        (max(turn % 30, 9), turn, role, text)
        for turn, (role, text) in enumerate(zip(roles, texts))
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_prevents_marker_injection_and_round_trips(turns):
    template = ChatTemplate(reserved=("<|endoftext|>",))
    rendered, spans = template.render(turns)
    assert template.parse(rendered) == turns and "<|endoftext|>" not in rendered
    assert [rendered.count(marker) for marker in template.markers] == [len(turns)] * 3
    assert [template.unescape(rendered[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]


def test_rejects_invalid_markers_and_malformed_text():
    for options in (
        {"turn_end": "<turn>"},
        {"turn_start": "###"},
        {"reserved": ("x",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**options)
    with pytest.raises(ValueError, match="not written"):
        ChatTemplate().parse("<turn>user<text>cut short")


def test_loss_mask_covers_exactly_the_assistant_tokens(table, formatter, tricky_turns):
    tokenizer = formatter.tokenizer()
    for row in formatter.format(table(TURN_SCHEMA, tricky_turns[::-1])).collect():
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in tricky_turns
            if conv_id == row.conv_id
        ]
        assert formatter.template.parse(row.text) == expected_turns and row.is_whole
        encoding, loss_spans = tokenizer.encode(row.text), [
            span for span in row.spans if span.role == "assistant"
        ]
        assert (
            row.ids == encoding.ids
            and tokenizer.token_to_id("<|endoftext|>") not in row.ids
        )
        assert row.loss_mask == [
            any(a < span.end and span.start < b for span in loss_spans)
            for a, b in encoding.offsets
        ]
        decoded_texts = [
            tokenizer.decode(row.ids[span.first_token : span.end_token], False)
            for span in row.spans
        ]
        assert list(map(formatter.template.unescape, decoded_texts)) == [
            text for _, text in expected_turns
        ]


@pytest.mark.parametrize(
    "name, tiles_texts", [(queries.TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_batch_encoding_matches_tokenizer_ids_and_offsets(name, tiles_texts):
    tokenizer = ChatFormatter(resolve_tokenizer_path(name)).tokenizer()
    encoder = SpanEncoder(tokenizer.to_str())
    assert encoder.tiles_texts == tiles_texts

    @settings(deadline=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(ADVERSARIAL_TEXT | st.text("ab 's1\t\x85\xa0é漢𝕎\u3000.")).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        tokens, offset = encoder.encode(texts), 0
        for text, start, end in zip(
            texts, tokens.bounds[:-1], tokens.bounds[1:], strict=True
        ):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            assert tokens.ids[start:end].tolist() == encoding.ids
            assert (
                list(
                    zip(
                        tokens.starts[start:end] - offset,
                        tokens.ends[start:end] - offset,
                    )
                )
                == encoding.offsets
            )
            offset += len(text)

    assert_matches_tokenizer()


def test_loss_mask_is_correct_when_tokenizer_drops_whitespace(table):
    formatter = ChatFormatter(resolve_tokenizer_path("word_bpe_49k.json"))
    messages = [
        ("user", " Good day "),
        ("assistant", "  Hello there "),
        ("assistant", " "),
    ]
    turns = table(
        TURN_SCHEMA,
        [
            (conv_id, turn, *message)
            for conv_id in (1, 2)
            for turn, message in enumerate(messages)
        ],
    )
    expected_ids = formatter.tokenizer().encode("hello there").ids
    for row in formatter.format(turns).collect():
        assert [
            token for token, in_loss in zip(row.ids, row.loss_mask) if in_loss
        ] == expected_ids


def test_splitting_long_conversation_preserves_tokens_and_digests(
    table, formatter, tricky_turns, monkeypatch
):
    turns = table(TURN_SCHEMA, tricky_turns + [(None, 1, "assistant", "again")] * 90)
    unsplit_df = formatter.format(turns)
    monkeypatch.setattr(chat, "PART_BYTES", 1000)
    split_df = formatter.format(turns)
    parts = split_df.orderBy("part").collect()
    assert max(len(part.spans) for part in parts) <= 16 and {
        part.is_whole for part in parts
    } == {True, False}
    for row in unsplit_df.collect():
        conv_parts = [part for part in parts if part.conv_id == row.conv_id]
        assert all(
            [entry for part in conv_parts for entry in part[name]] == row[name]
            for name in ("ids", "loss_mask")
        )
    digests = [
        rows(digest_conversations(formatter.read_back(formatted)))
        for formatted in (split_df, unsplit_df)
    ]
    assert digests[0] == digests[1]


def test_handles_ties_nulls_duplicates_column_collisions_and_empty_input(
    table, formatter
):
    edge_cases = [
        (1, None, None, None),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "𝕎"),
        (1, 2, "assistant", "𝕎"),
    ]
    turns = table("`c.1` int, at int, who string, said string", edge_cases)
    turns = turns.withColumns(
        dict.fromkeys(["conv_id", "part", "text", "bytes"], lit("x"))
    )

    def collect_digests(df):
        return rows(
            digest_conversations(
                formatter.read_back(formatter.format(df, "c.1", "at", "who", "said"))
            )
        )

    turns_hash, loss_hash = (
        sha256(text.encode()).hexdigest()
        for text in ("assistant\n𝕎\n" * 2 + "user\nb\n\n\n", "𝕎𝕎")
    )
    assert (
        collect_digests(turns) == [(1, 4, turns_hash, 2, loss_hash, 101)]
        and collect_digests(turns.limit(0)) == []
    )


def test_supports_custom_markers_roles_and_loss_on_turn_end(table):
    template = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")
    formatter = ChatFormatter(
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        template,
        ["bot"],
        learn_turn_end=True,
    )
    formatted = formatter.format(
        table(TURN_SCHEMA, [(1, 0, "user", "Hi"), (1, 1, "bot", "Yes")])
    )
    row = formatted.first()
    assert (
        row.text
        == "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>bot<|im_sep|>Yes<|im_end|>"
    )
    assert (
        row.loss_mask == [False] * 8 + [True] * 2
        and formatter.read_back(formatted).first().loss_text == "Yes"
    )


def test_digests_match_reference_sql(spark, table, sample_data, tricky_turns, tmp_path):
    turns = read_table(spark, sample_data, "conversations").union(
        table(TURN_SCHEMA, tricky_turns)
    )
    result = queries.format_and_read_back(write_table(turns, tmp_path, "conversations"))
    assert_same_table(
        result.toArrow(), run_sql(tmp_path, queries_sql.CONVERSATION_DIGESTS)
    )


def test_rejected_answers_are_masked_and_prompts_match_training_tokens(
    table, formatter
):
    messages = [
        ("user", "Sum? ", True),
        ("assistant", " 5", False),
        ("user", "No", None),
        ("assistant", " 4", None),
    ]
    turns = table(
        f"{TURN_SCHEMA}, ok boolean",
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    formatted = formatter.format(turns, learn_col="ok")
    row = formatted.first()
    assert (
        formatter.read_back(formatted).first().loss_text == " 4"
        and row.ids == formatter.format(turns).first().ids
    )
    for n_prompt_turns in (1, 3):
        prompt = formatter.template.prompt(
            [(role, text) for role, text, _ in messages[:n_prompt_turns]]
        )
        assert (
            formatter.tokenizer().encode(prompt).ids
            == row.ids[: row.spans[n_prompt_turns].first_token]
        )
