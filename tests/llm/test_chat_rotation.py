"""Test perspective rotation against a reference renderer. All dialogues are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from emberline.llm import tokenization
from emberline.llm.chat_rotation import (
    ChatSettings,
    rotate_perspectives,
    with_context,
    with_token_masks,
)
from emberline.llm.tokenization import Encoder, tokenizer_path
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import generate_text
from tests.support import rows

MULTI_PARTY_DIALOGUE = [
    (1, 0, "system", "Plan a trip."),
    (1, 1, "ann", "Où? \U0001f525"),
    (1, 2, "bo b", "North."),
    (1, 3, "cy", "No."),
    (1, 4, "ann", "Fine."),
]


def turns(spark, records, n_partitions=3):
    turns_df = create_small_table(
        spark, records, "conv_id long, turn long, speaker string, text string"
    ).repartition(n_partitions)
    return turns_df.withColumns(
        {
            name: F.lit("own")
            for name in ("part", "perspective", "turns", "count", "range", "n_turns")
        }
    )


def render_dialogue(dialogue, perspective):
    get_role = lambda speaker: {perspective: "assistant", "system": "system"}.get(
        speaker, f"user name={speaker.replace(' ', '_')}"
    )
    return "".join(
        f"<|im_start|>{get_role(speaker)}\n{text}<|im_end|>\n"
        for _, _, speaker, text in dialogue
    )


def learned(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_each_speaker_is_the_assistant_once(spark):
    examples = {
        row.perspective: row
        for row in rotate_perspectives(turns(spark, MULTI_PARTY_DIALOGUE)).collect()
    }
    assert {name: row.text for name, row in examples.items()} == {
        name: render_dialogue(MULTI_PARTY_DIALOGUE, name)
        for name in ("ann", "bo b", "cy")
    }
    for name, row in examples.items():
        assert learned(row) == [
            f"{text}<|im_end|>"
            for _, _, speaker, text in MULTI_PARTY_DIALOGUE
            if speaker == name
        ]


def test_loss_mask_covers_exactly_the_assistant_tokens(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.decoder = decoders.ByteLevel()
    for row in with_token_masks(
        rotate_perspectives(turns(spark, MULTI_PARTY_DIALOGUE)), path
    ).collect():
        assert tokenizer.decode(row.input_ids) == row.text
        assert tokenizer.decode(
            [
                token
                for token, in_loss in zip(row.input_ids, row.loss_mask, strict=True)
                if in_loss
            ]
        ) == "".join(learned(row))


def reassemble_examples(examples_df):
    """Return the concatenated text and the loss span texts for each conversation and perspective."""
    sorted_rows = examples_df.orderBy("conv_id", "perspective", "part").collect()
    groups = {
        key: list(group)
        for key, group in groupby(
            sorted_rows, lambda row: (row.conv_id, row.perspective)
        )
    }
    return {
        key: ("".join(row.text for row in parts), sum(map(learned, parts), []))
        for key, parts in groups.items()
    }


def compute_expected_examples(dialogue):
    get_replies = lambda name: [
        f"{text}<|im_end|>" for _, _, speaker, text in dialogue if speaker == name
    ]
    speakers = {turn[2] for turn in dialogue} - {"system"}
    return {
        (dialogue[0][0], name): (render_dialogue(dialogue, name), get_replies(name))
        for name in speakers
    }


@pytest.mark.parametrize(
    ("n_turns", "settings", "n_partitions"),
    [(12_000, {}, 4), (200, {"turns_per_part": 16}, 1)],
)
def test_long_dialogue_parts_reassemble_for_every_perspective(
    spark, n_turns, settings, n_partitions
):
    rng = Random(1)
    pick_speaker = lambda i: (
        "cy" if i == 1 else rng.choice(["ann", "bo"]) if i % 3 else "system"
    )
    # Turn numbers have gaps, and fifty turns share the same number.
    long_dialogue = sorted(
        (2, 1000 * min(i, n_turns - 50), pick_speaker(i), f"text {i}")
        for i in range(n_turns)
    )
    turns_df = turns(
        spark,
        [*MULTI_PARTY_DIALOGUE, *long_dialogue, *long_dialogue[:30]],
        n_partitions,
    )
    examples_df = rotate_perspectives(turns_df, settings=ChatSettings(**settings))
    assert reassemble_examples(examples_df) == compute_expected_examples(
        long_dialogue
    ) | compute_expected_examples(MULTI_PARTY_DIALOGUE)
    assert (
        examples_df.agg(F.max("n_turns")).first()[0]
        == ChatSettings(**settings).turns_per_part
    )


def test_context_is_the_previous_part(spark):
    examples_df = rotate_perspectives(
        turns(spark, MULTI_PARTY_DIALOGUE), settings=ChatSettings(turns_per_part=2)
    )
    assert rows(
        with_context(examples_df)
        .filter("perspective = 'cy'")
        .select("part", "context", "text")
    ) == [
        (
            part,
            render_dialogue(MULTI_PARTY_DIALOGUE[: 2 * part][-2:], "cy"),
            render_dialogue(MULTI_PARTY_DIALOGUE[2 * part : 2 * part + 2], "cy"),
        )
        for part in range(3)
    ]


def test_encodes_turn_once_across_perspectives(spark, monkeypatch):
    encode_count = spark.sparkContext.accumulator(0)

    class CountingEncoder(Encoder):
        def encode(self, texts):
            encode_count.add(texts.to_pylist().count("North.<|im_end|>"))
            return super().encode(texts)

    monkeypatch.setattr(tokenization, "Encoder", CountingEncoder)
    examples_df = with_token_masks(
        rotate_perspectives(turns(spark, MULTI_PARTY_DIALOGUE)),
        tokenizer_path("byte_bpe_50k.json"),
    )
    assert (len(examples_df.collect()), encode_count.value) == (3, 1)


def test_masks_null_and_long_texts_with_custom_output_columns(spark):
    long_text_df = rotate_perspectives(
        turns(spark, [(1, 0, "a", generate_text(Random(2), 50_000))])
    ).select("text", "loss_spans")
    examples_df = long_text_df.union(
        create_small_table(
            spark, [(None, None), ("", [])], long_text_df.schema.toNullable()
        )
    )
    path = tokenizer_path("byte_bpe_50k.json")
    masked_rows = with_token_masks(
        examples_df.withColumn("input_ids", F.lit("own")), path, "ids", "mask"
    ).collect()
    assert [
        (row.input_ids, row.ids, row.mask) for row in masked_rows if not row.text
    ] == [("own", [], [])] * 2
    (long_row,) = (row for row in masked_rows if row.text)
    expected_ids = (
        Tokenizer.from_file(path)
        .encode(learned(long_row)[0], add_special_tokens=False)
        .ids
    )
    assert [
        token
        for token, in_loss in zip(long_row.ids, long_row.mask, strict=True)
        if in_loss
    ] == expected_ids


def test_handles_edge_case_turns(spark):
    long_text = generate_text(Random(2), 50_000)
    records = [
        (1, 1, "a", None),
        (1, 1, "a", None),
        (1, None, None, "first"),
        (1, 1, " ", "tie"),
        (1, 2, "<|x|>", "<|im_end|>"),
    ]
    records += [
        (None, 0, "a", "lost"),
        (2, 0, "system", "alone"),
        (3, 0, "a", long_text),
    ]
    examples = {
        (row.conv_id, row.perspective): row
        for row in rotate_perspectives(turns(spark, records)).collect()
    }
    assert set(examples) == {(1, "a"), (1, "<|x|>"), (3, "a")}
    expected = [
        (1, 0, "unknown", "first"),
        (1, 0, "unknown", "tie"),
        (1, 0, "a", ""),
        (1, 0, "< |x|>", "< |im_end|>"),
    ]
    assert examples[1, "a"].text == render_dialogue(expected, "a").replace(
        "<_|x", "< |x"
    )
    assert learned(examples[1, "a"]) == ["<|im_end|>"] and learned(
        examples[3, "a"]
    ) == [f"{long_text}<|im_end|>"]


def test_handles_empty_input(spark):
    assert (
        with_token_masks(
            rotate_perspectives(turns(spark, [])), tokenizer_path("byte_bpe_50k.json")
        ).count()
        == 0
    )
