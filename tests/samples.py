"""Builders for raw files in the upstream source formats. All content is synthetic test data."""

from __future__ import annotations

import io
import json
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path

from tallyhouse.plans.cities.archives import VOTE_KINDS


def video(
    video_id: str | None, views: object = "1", channel_id: str | None = "c", **counts
) -> dict:
    """Build one video item for a poll response."""
    snippet = {
        "title": f"Video {video_id}",
        "channelId": channel_id,
        "channelTitle": channel_id and channel_id.upper(),
        "publishedAt": "2025-12-29T01:00:00+01:00",
    }
    return {
        "id": video_id,
        "snippet": snippet,
        "statistics": {"viewCount": views, **counts},
    }


def write_poll(
    raw_dir: Path | str, batch_id: int, hour: int, items: list[dict] | str
) -> Path:
    """Write a poll response fetched at ``hour`` on a fixed date; a string is written verbatim."""
    body = items if isinstance(items, str) else json.dumps({"items": items}, indent=1)
    return _write(
        raw_dir, f"feed-1_batch-{batch_id}_20251229T{hour:02d}0000Z.json", body
    )


def document(
    activity_id: str | None,
    activity_date: str | None = "2020-11-05",
    updated: str | None = "2020-12-01T10:00:00Z",
    topics: Iterable[str] = (),
    procedures: Iterable[str] = (),
) -> dict:
    """Build one activity document for a parliamentary register page."""
    return {
        "id": activity_id,
        "datum": activity_date,
        "aktualisiert": updated,
        "aktivitaetsart": "Rede",
        "dokumentart": "Plenarprotokoll",
        "deskriptor": [{"name": name, "typ": "Sachbegriffe"} for name in topics],
        "vorgangsbezug": [
            {"id": procedure_id, "titel": f"Vorgang {procedure_id}"}
            for procedure_id in procedures
        ],
    }


def write_page(
    raw_dir: Path | str, page_id: int, month: int, documents: list[dict] | str
) -> Path:
    """Write a register page to a month partition of 2020; a string is written verbatim."""
    body = (
        documents
        if isinstance(documents, str)
        else json.dumps({"documents": documents})
    )
    return _write(
        raw_dir, f"folder_year=2020/folder_month={month:02d}/page-{page_id}.json", body
    )


def make_zip(members: Iterable[tuple[str, str | bytes]]) -> bytes:
    """Build a ZIP archive from (name, content) pairs; duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members:
                archive.writestr(name, content)
    return buffer.getvalue()


def make_city_sheet(
    *lines: str, groups: str = "Partei;Anzahl Stimmen;Prozentzahl"
) -> str:
    """Build a city results CSV with the ten fixed columns followed by ``groups``."""
    header = "Schlüssel;Nummer;Art;A;A1;A2;A3;B;B1;C"
    return "\r\n".join([f"{header};{groups}", *lines, ""])


def make_city_archive(*sheets: str | bytes) -> bytes:
    """Build an archive of first, second and total votes; a single sheet is reused for all three."""
    return make_zip(zip(VOTE_KINDS, sheets * 3))


def write_files_with_manifest(
    raw_dir: Path | str, files: Iterable[tuple[dict, str | bytes | None]]
) -> str:
    """Write files and their manifest; a file with ``None`` content is listed but not written."""
    entries = []
    for index, (metadata, content) in enumerate(files):
        entries.append(json.dumps({"file": f"file {index}", **metadata}))
        if content is not None:
            _write(raw_dir, f"files/file {index}", content)
    _write(raw_dir, "manifest/entries.json", "\n".join(entries))
    return str(raw_dir)


def _write(base_dir: Path | str, relative_path: str, content: str | bytes) -> Path:
    path = Path(base_dir, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path
