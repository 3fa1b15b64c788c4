"""Table operators: pure ``DataFrame -> DataFrame`` functions over landed rows."""
