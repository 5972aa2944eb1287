"""Pattern mining and prediction on the star schema, for segmentation and portfolio planning."""
