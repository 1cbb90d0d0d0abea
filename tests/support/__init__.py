"""Independent, single-machine reference implementations and test data builders."""
