"""Reports and analyses as pure DataFrame-to-DataFrame functions."""
