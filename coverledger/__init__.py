"""Sales, commission and renewal reporting for an insurance distributor, on Spark."""

from coverledger.config import DEFAULTS, Settings
from coverledger.sources.tables import Inputs, Tables

__all__ = ["DEFAULTS", "Inputs", "Settings", "Tables"]
