"""Models trained on historical counsels to score recent ones, plus member segmentation."""
