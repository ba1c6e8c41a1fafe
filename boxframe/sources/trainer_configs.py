"""Read and write trainer configs, rendered from a model family's template and each run's settings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.formats.config_text import (
    field_pattern,
    parse_config,
    render_config,
    set_field,
)
from boxframe.functions.paths import group_file_path
from boxframe.functions.text import quote_proto_string
from boxframe.operators.skew import repartition_by_hash
from boxframe.operators.training_requests import ARCHITECTURES
from boxframe.sources.files import read_files, write_text_files
from boxframe.sources.storage import open_file
from boxframe.sources.tables import RUN_KEY

CONFIG_FILENAME = "pipeline.config"
PRETRAINED_CHECKPOINT = "pretrained/{family}/ckpt-0"

# Map each trainer config field to the setting that populates it.
_NUMERIC_FIELDS = {
    "model.{architecture}.num_classes": "num_classes",
    "train_config.batch_size": "batch_size",
    "train_config.num_steps": "total_steps",
    "eval_config.num_examples": "eval_count",
}
_STRING_FIELDS = {
    "train_config.fine_tune_checkpoint": "fine_tune_checkpoint",
    "train_input_reader.label_map_path": "label_map_path",
    "train_input_reader.tf_record_input_reader.input_path": "train_path",
    "eval_input_reader.label_map_path": "label_map_path",
    "eval_input_reader.tf_record_input_reader.input_path": "eval_path",
}
_QUANTIZATION_FIELD = "graph_rewriter.quantization"
_QUANTIZED_BITS = 8

# Placeholder that illustrates the template structure. Real training needs the pretrained checkpoint's own template.
_EXAMPLE_TEMPLATE = """
model { ARCHITECTURE { num_classes: 1 image_resizer { fixed_shape_resizer { height: 512 width: 512 } } } }
train_config { data_augmentation_options { random_horizontal_flip { } } }
train_input_reader { tf_record_input_reader { input_path: "unset" } }
eval_config { num_visualizations: 1 }
eval_input_reader { shuffle: false tf_record_input_reader { input_path: "unset" } }
"""


class ModelFamily(NamedTuple):
    template: str
    checkpoint: str


def load_model_families(
    template_dir: str | None = None, checkpoint: str = PRETRAINED_CHECKPOINT
) -> dict[str, ModelFamily]:
    """Load each family's template from ``<template_dir>/<family>.config`` and resolve its pretrained ``checkpoint``."""

    def load_template(family: str) -> str:
        if template_dir is None:
            return _EXAMPLE_TEMPLATE.replace("ARCHITECTURE", ARCHITECTURES[family])
        with open_file(f"{template_dir}/{family}.config") as stream:
            return stream.read().decode()

    return {
        family: ModelFamily(
            load_template(family), checkpoint.replace("{family}", family)
        )
        for family in ARCHITECTURES
    }


def write_configs(
    settings_df: DataFrame, families: Mapping[str, ModelFamily], output_dir: str
) -> DataFrame:
    """Write one complete config per run and return a manifest of the files.

    Repeated paths and evaluation readers in a template are collapsed to one of each. All other fields are preserved.
    """
    family_cases = [
        F.when(F.col("model_name") == name, _build_config_text(name, family))
        for name, family in families.items()
    ]
    config_text = F.coalesce(
        *family_cases,
        F.raise_error(F.concat(F.lit("There is no template for "), "model_name")),
    )
    return write_text_files(
        settings_df,
        output_dir,
        group_file_path(RUN_KEY, F.lit(CONFIG_FILENAME)),
        config_text,
        keep=RUN_KEY,
    )


def read_configs(files_df: DataFrame) -> DataFrame:
    """Read the listed config files, returning each ``config_text`` and the settings parsed from it."""
    configs_df = read_files(
        repartition_by_hash(files_df, "path"),
        lambda stream: [(stream.read().decode(),)],
        "config_text STRING",
    )

    def extract_field(path: str) -> Column:
        return F.regexp_extract(
            "config_text", field_pattern(path.format(architecture=r"\w+").split(".")), 1
        )

    def unquote(text: Column) -> Column:
        options = {
            "allowBackslashEscapingAnyCharacter": "true",
            "allowUnquotedControlChars": "true",
        }
        return F.from_json(F.format_string("[%s]", text), "ARRAY<STRING>", options)[0]

    numeric_cols = {
        setting: extract_field(path).cast("long")
        for path, setting in _NUMERIC_FIELDS.items()
    }
    return configs_df.withColumns(
        numeric_cols
        | {
            setting: unquote(extract_field(path))
            for path, setting in _STRING_FIELDS.items()
        }
    )


def _build_config_text(name: str, family: ModelFamily) -> Column:
    fields = {
        path.format(architecture=ARCHITECTURES[name]): F.col(setting)
        for path, setting in _NUMERIC_FIELDS.items()
    }
    for path, setting in _STRING_FIELDS.items():
        fields[path] = quote_proto_string(
            F.lit(family.checkpoint)
            if setting == "fine_tune_checkpoint"
            else F.col(setting)
        )
    delay = F.col("quantization_delay")
    bits = F.lit(_QUANTIZED_BITS)
    quantization = {"weight_bits": bits, "activation_bits": bits, "delay": delay}
    quantized_fields = fields | {
        f"{_QUANTIZATION_FIELD}.{field}": value for field, value in quantization.items()
    }
    return F.when(delay.isNull(), _fill_template(family.template, fields)).otherwise(
        _fill_template(family.template, quantized_fields)
    )


def _fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    config = parse_config(template.replace("%", "%%"))
    for arg_index, path in enumerate(fields, 1):
        config = set_field(config, path.split("."), f"%{arg_index}$s")
    return F.format_string(render_config(config), *fields.values())
