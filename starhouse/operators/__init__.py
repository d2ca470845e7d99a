"""Generic DataFrame transformations, independent of the car sales model."""
