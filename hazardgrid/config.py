"""Risk map configuration: service area, cell size, severity weights and source data constants."""

from dataclasses import dataclass

# Cell size in degrees, about one kilometre.
RESOLUTION = 0.01


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def cells(self, resolution: float = RESOLUTION) -> int:
        """Return the number of grid cells that intersect the box."""
        num_rows = round(self.north / resolution) - round(self.south / resolution) + 1
        num_columns = round(self.east / resolution) - round(self.west / resolution) + 1
        return num_rows * num_columns


@dataclass(frozen=True)
class RiskWeights:
    """Raw score weights per death, injury and accident."""

    deaths: int
    injuries: int
    accidents: int


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum scores, out of 100, for the HIGH and MEDIUM risk levels."""

    high: float
    medium: float


SERVICE_AREA = BoundingBox(south=21.5, north=26.5, west=119.0, east=122.5)
STANDARD_WEIGHTS = RiskWeights(deaths=10, injuries=3, accidents=1)
STANDARD_THRESHOLDS = RiskThresholds(high=70, medium=40)

# Defaults for requests that omit the location or radius.
DEFAULT_LAT = 25.0478
DEFAULT_LNG = 121.5170
DEFAULT_RADIUS_KM = 1.0

# Inclusive hour range of each daypart.
DAYPARTS = {
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
    "night": (0, 5),
}

# Inclusive valid range of each numeric field. Out-of-range values are placeholders or typos.
VALID_RANGES = {
    "hour": (0, 23),
    "month": (1, 12),
    "speed_limit": (10, 120),
    "party_age": (0, 120),
}

# Category values as they appear in the police data.
FATAL_CLASS = "A1"
INJURY_CLASS = "A2"
RAIN = "雨"
INTERSECTION = "交岔路"
NO_PROTECTION = "無"
HEAVY_VEHICLES = ("大貨車", "客運車")

# Naming convention for this year's police files, and the CSV header of each required field.
SOURCE_FILE_PREFIX = "114年度"
SOURCE_FILE_SUFFIX = ".csv"
SOURCE_HEADERS = {
    "lat": "緯度",
    "lng": "經度",
    "party_order": "當事者順位",
    "time_text": "發生時間",
    "casualty_text": "死亡受傷人數",
    "severity_class": "事故類別名稱",
    "weather": "天候名稱",
    "road_type": "道路型態大類別名稱",
    "speed_limit": "速限-第1當事者",
    "party_age": "當事者事故發生時年齡",
    "month_text": "發生月份",
    "cause": "肇因研判子類別名稱-主要",
    "police_unit": "處理單位名稱警局層",
}
