"""Token-level chat templating that converts conversations to token ids and a loss mask.

Each text is encoded separately, and template markers are inserted between texts as reserved ids,
so no token spans a turn boundary. Prefix sums of segment lengths give each id's position, and a
prefix sum over the boundaries of the trained spans gives the mask. Control strings inside a text
are escaped to prevent turn injection, even in the rendered string.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.bpe import ByteBpe
from tallybook.llm.texts import BLOCK_BYTES, TextBlock
from tallybook.operators.ordering import with_position

FORMATTED_SCHEMA = "token_ids array<int>, loss_mask array<boolean>, formatted string"
DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
TURNS_ARROW_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

# The segments of a turn, in order. Most turns have no BEGIN, NAME or NAME_END.
BEGIN, OPEN, NAME, NAME_END, TEXT, CLOSE = range(6)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a conversation. Each gets a reserved id after the tokenizer's vocabulary."""

    begin: str = "<s>"
    # (role, opening marker, closing marker) for each known role.
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    # Fallback for unknown roles: markers before the role name, before the text and after the text.
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)
    # Whether the closing marker of a trained turn also contributes to the loss.
    train_on_close: bool = False


@dataclass(frozen=True)
class ChatFormat:
    """Encodes and decodes conversations using a tokenizer and a chat template."""

    tokenizer: ByteBpe
    template: ChatTemplate = ChatTemplate()

    @cached_property
    def reserved_ids(self) -> dict[str, int]:
        """Mapping from each marker to its reserved token id."""
        role_markers = [
            marker for _, *markers in self.template.roles for marker in markers
        ]
        markers = dict.fromkeys(
            [self.template.begin, *role_markers, *self.template.other_role]
        )
        return {
            marker: token_id
            for token_id, marker in enumerate(markers, len(self.tokenizer.tokens))
        }

    @cached_property
    def _control_starts(self) -> str:
        """Regex matching the first character of a control string, at any level of escaping."""
        controls = [*self.reserved_ids, *map(bytes.decode, self.tokenizer.special_ids)]
        first_chars = {c[0] for c in controls}
        other_chars = {char for c in controls for char in c[1:]}
        if (
            first_chars & other_chars
            or "\\" in first_chars | other_chars
            or min(map(len, controls)) < 2
        ):
            raise ValueError(
                "A marker's first character may only start markers; no backslashes"
            )
        patterns = (rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in controls)
        return f"({'|'.join(patterns)})"

    def escape(self, text: str) -> str:
        r"""Escape control strings with a backslash: `</s>` to `<\/s>`, and `<\/s>` to `<\\/s>`."""
        return re.sub(self._control_starts, r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Remove one level of escaping added by `escape`."""
        return re.sub(self._control_starts + r"\\", r"\1", text)

    def assemble(
        self, conversations: pa.ListArray, is_first_part: np.ndarray
    ) -> pa.Array:
        """Format and tokenize lists of turns. `is_first_part` marks those that start a conversation."""
        template = self.template
        reserved_ids = self.reserved_ids
        turns = conversations.flatten()
        turn_offsets = arrays.lengths_to_offsets(
            conversations.value_lengths().to_numpy()
        )
        roles = turns.field("role").to_pylist()
        role_markers = {
            role: (prefix, "", "", suffix) for role, prefix, suffix in template.roles
        }
        prefix, separator, suffix = template.other_role

        segments = np.full((len(turns), 6), "", object)
        segments[turn_offsets[:-1][is_first_part], BEGIN] = template.begin
        delimiters = [
            role_markers.get(role) or (prefix, self.escape(role), separator, suffix)
            for role in roles
        ]
        segments[:, [OPEN, NAME, NAME_END, CLOSE]] = np.array(delimiters, object)
        texts = [self.escape(text) for text in turns.field("text").to_pylist()]
        segments[:, TEXT] = np.array(texts, object)

        lengths = (segments != "").astype(np.int64)
        ids_by_slot = {}
        for slot in (BEGIN, OPEN, NAME_END, CLOSE):
            ids_by_slot[slot] = [
                reserved_ids[marker] for marker in segments[:, slot] if marker
            ]
        for slot in (NAME, TEXT):
            ids_by_slot[slot], offsets = self.tokenizer.encode(
                TextBlock.of(segments[:, slot].tolist())
            )
            lengths[:, slot] = np.diff(offsets)

        starts = arrays.lengths_to_offsets(lengths.ravel())
        ids = np.empty(starts[-1], np.int32)
        for slot, slot_ids in ids_by_slot.items():
            ids[arrays.concat_ranges(starts[slot:-1:6], lengths[:, slot])] = slot_ids

        trained_offsets = 6 * np.flatnonzero(
            [role in template.trained_roles for role in roles]
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[trained_offsets + TEXT]] += 1
        mask_deltas[starts[trained_offsets + CLOSE + template.train_on_close]] -= 1

        rendered = TextBlock.of(segments.ravel().tolist())
        return arrays.to_struct_array(
            token_ids=arrays.to_list_array(ids, starts[6 * turn_offsets]),
            loss_mask=arrays.to_list_array(
                np.cumsum(mask_deltas[:-1]) > 0, starts[6 * turn_offsets]
            ),
            formatted=TextBlock(
                rendered.data, rendered.offsets[6 * turn_offsets]
            ).to_strings(),
        )

    def disassemble(self, token_ids: pa.ListArray, loss_mask: pa.ListArray) -> pa.Array:
        """Decode the turns and the text selected by the loss mask, using only the ids and mask."""
        (ids, offsets), (mask, _) = arrays.from_list_array(
            token_ids
        ), arrays.from_list_array(loss_mask)
        marker_pos = np.flatnonzero(ids >= len(self.tokenizer.tokens))
        segment_offsets = np.append(marker_pos, len(ids))
        texts = self.tokenizer.decode(ids, segment_offsets).to_pylist()
        trained_texts = self.tokenizer.decode(
            np.where(mask, ids, -1), segment_offsets
        ).to_pylist()

        role_by_open_id = {
            self.reserved_ids[prefix]: role for role, prefix, _ in self.template.roles
        }
        name_end_id = self.reserved_ids[self.template.other_role[1]]
        marker_ids = ids[marker_pos].tolist()
        bounds = np.searchsorted(marker_pos, offsets).tolist()
        turns, loss_texts = [], []
        for start, stop in zip(bounds, bounds[1:]):
            turns.append([])
            for i in range(start, stop):
                if marker_ids[i] in role_by_open_id:
                    turns[-1].append(
                        (role_by_open_id[marker_ids[i]], self.unescape(texts[i]))
                    )
                elif marker_ids[i] == name_end_id:
                    turns[-1].append(
                        (self.unescape(texts[i - 1]), self.unescape(texts[i]))
                    )
            loss_texts.append(
                "".join(
                    self.unescape(text) for text in trained_texts[start:stop] if text
                )
            )
        return arrays.to_struct_array(
            turns=pa.array(turns, TURNS_ARROW_TYPE), loss_text=pa.array(loss_texts)
        )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat,
    turns_per_part: int = 256,
    read_back: bool = False,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows into one row per conversation and part.

    Returns `conv_id`, `part`, `n_parts`, `token_ids`, `loss_mask` and `formatted`, the rendered
    string. Conversations longer than `turns_per_part` turns are split into parts that are processed
    in separate tasks and concatenate to the full conversation. For auditing, `read_back` adds
    `turns` and `loss_text`, decoded from the ids and the mask.

    A null role or text is treated as empty, and text is never truncated. Rows are ordered by `turn`,
    nulls first, then by role and text; duplicate rows are kept as separate turns. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    runtime.ship_library(turns.sparkSession)
    chat_format_bc = turns.sparkSession.sparkContext.broadcast(chat_format)

    def format_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for turn_lists, parts in batches:
            turn_offsets = arrays.lengths_to_offsets(
                turn_lists.value_lengths().to_numpy()
            )
            byte_offsets = TextBlock.of(turn_lists.flatten().field("text")).offsets[
                turn_offsets
            ]
            for chunk in arrays.iter_batch_slices(
                byte_offsets, BLOCK_BYTES, len(turn_lists)
            ):
                encoded = chat_format_bc.value.assemble(
                    turn_lists[chunk], parts[chunk].to_numpy() == 0
                )
                fields = dict(zip(encoded.type.names, encoded.flatten()))
                if read_back:
                    decoded = chat_format_bc.value.disassemble(
                        fields["token_ids"], fields["loss_mask"]
                    )
                    fields.update(zip(decoded.type.names, decoded.flatten()))
                yield arrays.to_struct_array(**fields)

    return_type = (
        f"{FORMATTED_SCHEMA}, {DECODED_SCHEMA}" if read_back else FORMATTED_SCHEMA
    )
    formatted = F.arrow_udf(format_batches, return_type)("rows", "part")
    return runtime.with_struct_fields(
        _group_turns_into_parts(turns, turns_per_part), formatted
    ).drop("rows")


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect sorted lists of at most `turns_per_part` turns. Only long conversations are ranked."""
    sort_cols = ["turn", "role", "text"]
    turns = turns.select(
        "conv_id", "turn", *[runtime.to_valid_text(c).alias(c) for c in sort_cols[1:]]
    )
    key = F.struct("conv_id")
    n_parts = F.ceil(F.count("*") / turns_per_part)
    part_counts = turns.groupBy(key.alias("key")).agg(n_parts.alias("value"))
    turns = runtime.with_lookup(
        turns, key, runtime.stored(part_counts.where("value > 1")), "n_parts"
    )

    single_part_df = turns.where("n_parts IS NULL").withColumns(
        {"n_parts": F.lit(1), "pos": F.lit(1)}
    )
    multi_part_df = with_position(
        turns.where("n_parts IS NOT NULL"), ["conv_id"], sort_cols
    )
    return (
        multi_part_df.unionByName(single_part_df)
        .groupBy(
            "conv_id",
            F.expr(f"(pos - 1) DIV {turns_per_part}").alias("part"),
            "n_parts",
        )
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("rows"))
    )
