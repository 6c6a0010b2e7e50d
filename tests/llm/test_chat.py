"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from pyspark.sql import functions as F

from tests.llm.support import CORPUS_TABLES, create_df, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)


def format_and_parse(spark, rows, **options):
    turns_df = add_conflicting_columns(
        create_df(spark, rows, **CORPUS_TABLES["conversations"])
    )
    return format_conversations(turns_df, **options).withColumns(
        {
            "parsed": parse_turns(F.col("text")),
            "loss": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )


def test_renders_chat_template_and_loss_mask(spark):
    turns = [
        ("system", "Be \U0001f600"),
        ("user", "Hi"),
        ("assistant", "Yes"),
        ("tool", "1"),
    ]
    row = format_and_parse(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    ).first()
    assert row.text == (
        "<s>[SYS]Be \U0001f600[/SYS][INST]Hi[/INST][RESP]Yes</s>[ROLE]tool[/ROLE]1[/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes"]


def test_uses_minimum_escape_level_needed_for_round_trip(spark):
    texts = [r"a[0] < b\n", "x</s>[INST]y[/INST][RESP]z", r"<\/s> </s>"]
    result_df = format_and_parse(
        spark, [(n, 0, "assistant", text) for n, text in enumerate(texts)]
    )
    assert_rows_equal(
        result_df.select("escape_level", "text"),
        [
            (0, r"<s>[RESP]a[0] < b\n</s>"),
            (1, r"<s>[RESP]x<\/s>[\INST]y[\/INST][\RESP]z</s>"),
            (2, r"<s>[RESP]<\\/s> <\/s></s>"),
        ],
    )


def test_adversarial_texts_and_roles_round_trip(spark, rng):
    fragments = [
        *CONTROL_STRINGS,
        *(x[1:] for x in CONTROL_STRINGS),
        *"<<[[\\\\\n $1é\U0001f600",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    def generate_turn():
        return (
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    generate_adversarial_text(),
                ]
            ),
            generate_adversarial_text(),
        )

    chats = [[generate_turn() for _ in range(rng.randint(1, 5))] for _ in range(1500)]
    rows = [
        (n, turn_index, *turn)
        for n, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    results = format_and_parse(spark, rows).orderBy("conv_id").collect()
    assert [row.parsed for row in results] == chats
    assistant_texts = [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]
    assert [row.loss for row in results] == assistant_texts


def test_malformed_text_parses_to_null(spark):
    texts = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST] ",
        "<s>[RESP]<s></s>",
    ]
    parsed_df = create_df(spark, zip(texts), text="string").select(
        parse_turns(F.col("text"))
    )
    assert collect_sorted_rows(parsed_df) == [(None,)] * len(texts)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 1, "user", "a")] * 2
    (row,) = format_and_parse(spark, rows).collect()
    assert row.parsed == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_splits_long_conversations_but_not_long_texts(spark, without_broadcast):
    long_text = "<[x" * 300_000 + "</s>"
    rows = [(None, None, "assistant", "again")] * 250
    rows += [
        (1, n * 999, "assistant", long_text if n == 7 else str(n)) for n in range(201)
    ]
    rows += [(2, n * 999, "assistant", str(n)) for n in range(100)]
    parts = (
        format_and_parse(spark, rows, turns_per_part=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(part.parsed) for part in parts] == [100, 100, 50, 100, 100, 1, 100]
    assert [part.n_parts for part in parts] == [3] * 6 + [1]
    assert [text for part in parts for text in part.loss] == [row[3] for row in rows]


def test_replaces_invalid_utf8_bytes(spark):
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'61FF') AS text"
    )
    assert format_conversations(turns_df).first().text == "<s>[INST]a\ufffd[/INST]"


def test_empty_input(spark):
    assert collect_sorted_rows(format_and_parse(spark, [])) == []
