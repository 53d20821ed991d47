"""A PySpark warehouse that attributes creators' videos to the product samples they were sent."""

__version__ = "0.1.0"
