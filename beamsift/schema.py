"""Column names and constants for the event table."""

from pyspark.sql.types import DoubleType, StructField, StructType

EVENT_ID = "event_id"
LINE_ID = "line_id"
MODEL_NAME = "model_name"
LABEL = "label"
SCORE = "score"

SIGNAL = 1.0
BACKGROUND = 0.0

# Sentinel value the detector writes for a missing measurement.
SENTINEL = -999.0

# Default random seed for all data splits and model fits.
SEED = 42

MEASUREMENTS = tuple(f"f{i}" for i in range(28))
EVENT_COLUMNS = (LABEL, *MEASUREMENTS)

# Measurement columns by position: the lepton, the missing energy, four jets of
# (pT, eta, phi, b-tag) each, and seven invariant masses.
LEPTON_PT, LEPTON_ETA, LEPTON_PHI, MET, MET_PHI = MEASUREMENTS[:5]
JET_PTS = MEASUREMENTS[5:21:4]
JET_BTAGS = MEASUREMENTS[8:21:4]
LOW_LEVEL = MEASUREMENTS[:21]
MASSES = MEASUREMENTS[21:]
M_JJ, M_JJJ, M_LV, M_JLV, M_BB, M_WBB, M_WWBB = MASSES

DERIVED = ("lepton_energy", "ht", "mt_lep_met", "n_bjets")
FEATURES = (*MEASUREMENTS, *DERIVED)

# Vector columns that hold FEATURES before and after scaling.
VECTOR = "features"
SCALED_VECTOR = "scaled_features"


def event_schema(n_measurements: int = len(MEASUREMENTS)) -> StructType:
    """Return the event file schema: a label followed by the measurements, all nullable."""
    names = [LABEL, *(f"f{i}" for i in range(n_measurements))]
    return StructType([StructField(name, DoubleType()) for name in names])
