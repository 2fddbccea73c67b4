"""Loading a tokenizer for use in tasks."""

import json
import os
import re
from pathlib import Path

from tokenizers import Tokenizer

from sunwake.llm.kernels.encoder import Encoder, WordForm

# The two kinds of byte-level BPE whose words can be encoded apart, by the steps of their normalizer and pre-tokenizer.
_SPACE_KEEPING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPACE_DROPPING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_WORD_FORMS = {"spaced": _SPACE_KEEPING_STEPS, "folded": _SPACE_DROPPING_STEPS}


def load_encoder(
    name: str, end_id: int, folder: str | None = None, specials_as_text: bool = False
) -> Encoder:
    """The ``tokenizers`` JSON file ``name`` in ``folder``, by default ``$TOKENIZER_DIR``.

    Only this process reads the file. With ``specials_as_text``, a special token that is spelled out in a text
    is encoded as ordinary characters.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    size = 1 + max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return Encoder(
        definition,
        size,
        end_id,
        _detect_word_form(json.loads(definition)),
        specials_as_text,
    )


def _detect_word_form(config: dict) -> WordForm | None:
    added_tokens_stay_whole = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    if (
        config["model"].get("type") != "BPE"
        or config["model"].get("dropout")
        or not added_tokens_stay_whole
    ):
        return None
    steps = [
        *_get_pipeline_steps(config["normalizer"], "normalizers"),
        *_get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"),
    ]
    for form, known in _WORD_FORMS.items():
        if len(known) == len(steps) and all(
            step == step | wanted for step, wanted in zip(steps, known)
        ):
            return form
    return None


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
