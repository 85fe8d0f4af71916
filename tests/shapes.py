"""Small geometries shared by the tests."""

from pyspark.sql import Row


def ring(*xy):
    pts = [Row(lon=float(x), lat=float(y)) for x, y in xy]
    return pts + [pts[0]]


# A square with a notch cut from the top edge and a square hole.
SHAPE_U = [
    [
        ring((0, 0), (10, 0), (10, 10), (6, 10), (6, 6), (4, 6), (4, 10), (0, 10)),
        ring((2, 2), (4, 2), (4, 4), (2, 4)),
    ]
]


def point(x, y):
    return Row(lon=float(x), lat=float(y))


def segment(x1, y1, x2, y2):
    return [point(x1, y1), point(x2, y2)]
