"""Code values stored in the tables, and the office's calendar settings."""

OFFICE_TIME_ZONE = "America/Mexico_City"

# Each month's landing tables are stored in a namespace named `<prefix><period>`.
NAMESPACE_PREFIX = "insumos_"

# Ledger statuses.
PENDING = "PENDIENTE"
MATCHED = "OK"
MISMATCHED = "DISCREPANCIA"
LEDGER_STATUSES = (PENDING, MATCHED, MISMATCHED)

# Incident severities, most severe first. The rule catalog uses RULE_WARNING instead of WARNING.
HIGH = "ALTA"
MEDIUM = "MEDIA"
LOW = "BAJA"
WARNING = "ADVERTENCIA"
SEVERITIES = (HIGH, MEDIUM, LOW, WARNING)
RULE_WARNING = "WARNING"

# Incident statuses.
DETECTED = "DETECTADA"
IN_REQUEST = "EN_PEDIMENTO"
ATTENDED = "ATENDIDA"
CLOSED_BY_REPROCESS = "CERRADA-REPROCESO"
CLOSED_MANUALLY = "CERRADA-MANUAL"

# Process phase assigned to incidents detected during validation.
VALIDATION_PHASE = "MIT_VALIDACION"

# Work-request statuses.
REQUESTED = "SOLICITADO"
IN_PROGRESS = "EN_PROCESO"
BLOCKED = "BLOQUEADO"
CANCELLED = "CANCELADO"
FINISHED = "FINALIZADO"

# Rule and user statuses.
ACTIVE = "ACTIVO"
INACTIVE = "INACTIVO"
