"""Unpacking landed archives on the executors.

Each archive row is opened in memory by the task that reads it (``mapInPandas``);
nothing is unpacked to a local folder and no archive passes through the driver.
A member is identified by its archive and its path inside it, so two archives
holding a member of the same name never overwrite each other.  An archive that
cannot be read in full yields a single error row and no members.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File name endings of the archive formats, and the tar read mode of each.
ARCHIVE_SUFFIXES = {".zip": None, ".tar": "r:", ".tar.gz": "r:gz", ".tgz": "r:gz", ".tar.bz2": "r:bz2"}

MEMBER_SCHEMA = "archive_path string, member string, content binary, size bigint, error string"
MEMBER_SCHEMA_LANDED = MEMBER_SCHEMA + ", landed_at timestamp_ntz"


def is_archive(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    cond = F.lit(False)
    for suffix in ARCHIVE_SUFFIXES:
        cond = cond | p.endswith(suffix)
    return cond


def _tar_mode(path: str) -> str | None:
    for suffix in (".tar.gz", ".tgz", ".tar.bz2", ".tar"):
        if path.endswith(suffix):
            return ARCHIVE_SUFFIXES[suffix]
    return None


def read_members(path: str, data: bytes) -> Iterator[tuple[str, bytes]]:
    """Regular-file members of one archive as ``(member path, bytes)``, one at a time;
    raises where the archive cannot be read on."""
    if path.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    yield info.filename, z.read(info)
        return
    with tarfile.open(fileobj=io.BytesIO(data), mode=_tar_mode(path)) as t:
        for m in t:
            if m.isfile():
                f = t.extractfile(m)
                yield m.name, f.read() if f is not None else b""
        t.fileobj.seek(t.offset)  # iteration also stops, without an error, at a damaged or missing header
        if t.fileobj.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
            raise tarfile.ReadError("damaged or incomplete after the last readable member")


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads each archive twice: once to see that it can be read in full, and once to hand
    out its members, so that only one of them is in memory."""
    for pdf in batches:
        extra = [c for c in pdf.columns if c not in ("path", "content")]
        for row in pdf.to_dict("records"):
            path, data, own = row["path"], bytes(row["content"]), {c: row[c] for c in extra}
            try:
                for _ in read_members(path, data):
                    pass
            except Exception as exc:  # any failure means the archive is unreadable
                message = f"{type(exc).__name__}: {exc}".strip() or "unreadable archive"
                failed = {"archive_path": path, "member": None, "content": None, "size": None, "error": message}
                yield pd.DataFrame([failed | own])
                continue
            for name, content in read_members(path, data):
                member = {"archive_path": path, "member": name, "content": content, "size": len(content), "error": None}
                yield pd.DataFrame([member | own])


def unpack_archives(landed: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """One row per regular member of every archive in ``landed`` (``path``,
    ``content``): archive path, member path, bytes, size and a null error; or one
    error row per unreadable archive.  Non-archive files give no rows.  With
    ``keep_landed_at`` each row also carries its archive's ``landed_at``, so no
    join has to bring it back to the (large) member rows."""
    if keep_landed_at:
        archives = landed.where(is_archive("path")).select("path", "content", "landed_at")
        return archives.mapInPandas(_unpack, MEMBER_SCHEMA_LANDED)
    archives = landed.where(is_archive("path")).select("path", "content")
    return archives.mapInPandas(_unpack, MEMBER_SCHEMA)
