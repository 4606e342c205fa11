"""Fixed vocabularies of the vehicle-detection domain.

These values must equal the ones the training and serving tools use, so they
are stated plainly here and passed on as parameter defaults.
"""

from __future__ import annotations

# Target class names searched in the class dictionary, in sampling order.
TARGETS = ("car", "truck", "bus", "taxi")

# Detector class ids: name -> id, matched case-sensitively on the display name.
CLASS_IDS = {"Car": 0, "Taxi": 1, "Truck": 2, "Bus": 3}

# Detector class names in class-id order.
CLASS_NAMES = ("Car", "Taxi", "Truck", "Bus")

# Canonical class name for each lower-case target.
CANONICAL = {"car": "Car", "taxi": "Taxi", "truck": "Truck", "bus": "Bus"}

# Overlay colours (red, green, blue), looked up exactly by label text.
OVERLAY_COLOURS = {
    "Car": (0, 128, 255), "car": (0, 128, 255),
    "Vehicle registration plate": (0, 204, 102), "vehicle registration plate": (0, 204, 102),
    "Truck": (255, 102, 178), "truck": (255, 102, 178),
    "Taxi": (0, 0, 255), "taxi": (0, 0, 255),
    "Bus": (255, 0, 255), "bus": (255, 0, 255),
    "Cart": (255, 255, 0), "cart": (255, 255, 0),
    "Golf cart": (255, 128, 0), "golf cart": (255, 128, 0),
}

# Colour of labels without an entry above.
DEFAULT_COLOUR = (192, 192, 192)

# Image-list splits accepted by the strict manifest parser.
MANIFEST_SPLITS = ("test", "train", "validation", "challenge2018")

# Augmentation settings written into the dataset description file.
AUGMENTATION = (
    ("hsv_h", 0.015), ("hsv_s", 0.7), ("hsv_v", 0.4), ("degrees", 15.0),
    ("translate", 0.1), ("scale", 0.5), ("shear", 0.0), ("flipud", 0.5),
    ("fliplr", 0.5), ("mosaic", 1.0), ("mixup", 0.0),
)

# Serving run whose detections annotate uploads.
SERVING_RUN = "0f5e7c2a9b1d4e8f6a3c0d7b2e9f1a4c"
