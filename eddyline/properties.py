"""Load job settings from a properties file."""

from configparser import ConfigParser
from dataclasses import fields
from pathlib import Path
from typing import Self


class PropertiesMixin:
    """Mixin that loads a dataclass with str, int and bool fields from a properties file."""

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read lines such as ``search.enabled = false``; a dot stands for an underscore."""
        parser = ConfigParser(interpolation=None)
        parser.read_string("[job]\n" + Path(path).read_text(encoding="utf-8"))
        getters = {int: parser.getint, bool: parser.getboolean, str: parser.get}
        field_map = {field.name.replace("_", "."): field for field in fields(cls)}
        if unknown_keys := set(parser["job"]) - set(field_map):
            raise ValueError(f"unknown settings in {path}: {sorted(unknown_keys)}")
        return cls(
            **{
                field_map[key].name: getters[field_map[key].type]("job", key)
                for key in parser["job"]
            }
        )
