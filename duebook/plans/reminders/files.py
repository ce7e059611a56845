"""The logo and attachments that the mail relay adds to every message in a run."""

from __future__ import annotations

import json
import logging
from pathlib import PurePosixPath

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import from_json, lit

from duebook.operators.letters import LOGO_CONTENT_ID
from duebook.settings import MailSettings
from duebook.sources.paths import SharedPath
from duebook.sources.run_store import ENVELOPE_SCHEMA

logger = logging.getLogger(__name__)


def build_message_files(spark: SparkSession, mail: MailSettings) -> Column:
    """Build an array column of the inline logo, then the attachments with their display names; skip missing files."""
    file_specs = []
    if mail.logo_path:
        name = PurePosixPath(mail.logo_path).name
        content_type = (
            "image/jpeg" if name.lower().endswith((".jpg", ".jpeg")) else "image/png"
        )
        file_specs.append(
            ("inline", name, content_type, LOGO_CONTENT_ID, mail.logo_path)
        )
    for attachment in mail.attachments:
        path, name = (
            (attachment, PurePosixPath(attachment).name)
            if isinstance(attachment, str)
            else attachment
        )
        file_specs.append(("attachment", name, "application/octet-stream", None, path))

    files = []
    files_schema = ENVELOPE_SCHEMA["files"].dataType
    for *metadata, path in file_specs:
        file = SharedPath(spark, path)
        if file.exists():
            files.append(
                dict(
                    zip(
                        files_schema.elementType.names,
                        (*metadata, str(file), file.size()),
                        strict=True,
                    )
                )
            )
        else:
            logger.warning(
                "The %s %s is missing and is left out.",
                "logo" if metadata[3] else "attachment",
                file,
            )
    return from_json(lit(json.dumps(files)), files_schema)
