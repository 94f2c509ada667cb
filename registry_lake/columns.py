"""Names of the metadata columns added to lake tables, and the change label values."""

IMPORTED_AT = "sys_datimportacao"
UPDATED_AT = "sys_datatualizacao"
HASH = "sys_vlrhash"
AUDIT_COLUMNS = (IMPORTED_AT, UPDATED_AT, HASH)

LABEL = "txtcontroleatualizacao"

# Identifies a row's snapshot in tables that contain multiple snapshots.
SNAPSHOT = "snapshot_date"

# Stored on each gold row: the timestamp of the latest run whose input contained the key.
LAST_SEEN = "sys_last_seen"

NEW = "NOVO"
UPDATED = "ATUALIZADO"
UNCHANGED = "TRATADO_ANTERIORMENTE"
SUPERSEDED = "SUPERADO"
