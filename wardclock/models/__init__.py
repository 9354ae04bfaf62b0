"""Models for sepsis prediction, stay outcome prediction and clinical phenotyping of stays."""
