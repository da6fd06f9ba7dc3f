"""Named jobs over a folder of collector logs."""
