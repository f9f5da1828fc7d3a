"""Built-in reports. Each is a function that takes a Spark session and a folder of input tables."""
