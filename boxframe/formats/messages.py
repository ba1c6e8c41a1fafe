"""The ``Example`` and ``Event`` protobuf messages, declared here so that executors do not need TensorFlow."""

import functools
from typing import Any

# The public wire schema of each message, as (name, number, type) tuples. A "[]" suffix marks a repeated field.
MESSAGE_SCHEMAS = {
    "BytesList": [("value", 1, "bytes[]")],
    "FloatList": [("value", 1, "float[]")],
    "Int64List": [("value", 1, "int64[]")],
    "Feature": [
        ("bytes_list", 1, "BytesList"),
        ("float_list", 2, "FloatList"),
        ("int64_list", 3, "Int64List"),
    ],
    "FeatureEntry": [("key", 1, "bytes"), ("value", 2, "Feature")],
    "Features": [("feature", 1, "FeatureEntry[]")],
    "Example": [("features", 1, "Features")],
    "SummaryValue": [("tag", 1, "bytes"), ("simple_value", 2, "float")],
    "Summary": [("value", 1, "SummaryValue[]")],
    "Event": [
        ("wall_time", 1, "double"),
        ("step", 2, "int64"),
        ("summary", 5, "Summary"),
    ],
}


def new_message(name: str) -> Any:
    classes, _ = _load_protobuf_runtime()
    return classes[name]()


def parse_message(name: str, payload: bytes) -> Any | None:
    """Deserialize the payload as the named message type, or return None if it is malformed."""
    classes, decode_error = _load_protobuf_runtime()
    try:
        return classes[name].FromString(payload)
    except decode_error:
        return None


def decode_text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


@functools.cache
def _load_protobuf_runtime() -> tuple[dict[str, type], type[Exception]]:
    try:
        from google.protobuf import descriptor_pb2, message, message_factory
    except ImportError as error:
        raise ImportError(
            "Training shards and event logs need the protobuf package on the executors"
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="records.proto", syntax="proto2"
    )
    for name, fields in MESSAGE_SCHEMAS.items():
        message_proto = file_proto.message_type.add(name=name)
        for field_name, number, type_spec in fields:
            field_type = type_spec.removesuffix("[]")
            is_repeated = type_spec.endswith("[]")
            label = (
                field_proto.LABEL_REPEATED
                if is_repeated
                else field_proto.LABEL_OPTIONAL
            )
            field = message_proto.field.add(name=field_name, number=number, label=label)
            if field_type in MESSAGE_SCHEMAS:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{field_type.upper()}")
                field.options.packed = is_repeated and field_type != "bytes"
    return message_factory.GetMessages([file_proto]), message.DecodeError
