"""The standard knowledge base: fuzzy sets, rules, concept tree and output labels."""

from cohortwise.functions.fuzzy import FuzzySet
from cohortwise.functions.premises import written
from cohortwise.operators.inference import Rule, RuleBase

TERMS = ("low", "medium", "high")

# Breakpoints of the nine standard sets, over inputs normalized to 0..1.
FUZZY_SETS = (
    FuzzySet("gpa_low", "gpa", "left", 0.25, 0.5),
    FuzzySet("gpa_medium", "gpa", "triangle", 0.35, 0.6, 0.8),
    FuzzySet("gpa_high", "gpa", "right", 0.65, 0.85),
    FuzzySet("attendance_low", "attendance", "left", 0.45, 0.7),
    FuzzySet("attendance_medium", "attendance", "triangle", 0.55, 0.75, 0.9),
    FuzzySet("attendance_high", "attendance", "right", 0.8, 0.95),
    FuzzySet("workload_low", "workload", "left", 0.25, 0.5),
    FuzzySet("workload_medium", "workload", "triangle", 0.35, 0.6, 0.8),
    FuzzySet("workload_high", "workload", "right", 0.65, 0.85),
)
MEMBERSHIPS = tuple(fuzzy_set.name for fuzzy_set in FUZZY_SETS)

# The five standard conclusions.
HIGH_RISK = "AcademicRiskHigh"
MODERATE_RISK = "AcademicRiskModerate"
LOW_RISK = "AcademicRiskLow"
URGENT = "UrgentIntervention"
NORMAL = "NormalIntervention"

# The eight standard rules: premise, conclusion and certainty factor.
_RULES = {
    "R1": ("AND(gpa_low, attendance_low)", HIGH_RISK, 0.95),
    "R2": ("AND(gpa_low, OR(attendance_low, workload_high))", HIGH_RISK, 0.9),
    "R3": ("AND(gpa_medium, attendance_low)", MODERATE_RISK, 0.85),
    "R4": ("AND(gpa_high, attendance_high)", LOW_RISK, 0.95),
    "R5": (HIGH_RISK, URGENT, 0.95),
    "R6": (f"AND({MODERATE_RISK}, workload_high)", URGENT, 0.9),
    "R7": (MODERATE_RISK, NORMAL, 0.85),
    "R8": (LOW_RISK, NORMAL, 0.75),
}
_DESCRIPTIONS = {
    "R1": "Low grades with low attendance mean high risk",
    "R2": "Low grades with low attendance or a high workload mean high risk",
    "R3": "Medium grades with low attendance mean moderate risk",
    "R4": "High grades with high attendance mean low risk",
    "R5": "High risk calls for urgent intervention",
    "R6": "Moderate risk with a high workload calls for urgent intervention",
    "R7": "Moderate risk calls for normal monitoring",
    "R8": "Low risk calls for normal monitoring",
}
RULE_BASE = RuleBase(
    Rule(
        rule_id,
        written(premise),
        conclusion,
        cf,
        "final" if conclusion in (URGENT, NORMAL) else "intermediate",
        _DESCRIPTIONS[rule_id],
    )
    for rule_id, (premise, conclusion, cf) in _RULES.items()
)

# The standard concept tree as a child-to-parent mapping. All edges have the same relation type.
CONCEPT_RELATION = "is-a"
CONCEPT_PARENTS = {
    "Student": None,
    "AcademicPerformance": "Student",
    "AttendanceBehavior": "Student",
    "WorkloadLevel": "Student",
    "AcademicRisk": "Student",
    "Intervention": "Student",
    "HighRisk": "AcademicRisk",
    "ModerateRisk": "AcademicRisk",
    "LowRisk": "AcademicRisk",
    "UrgentIntervention": "Intervention",
    "NormalIntervention": "Intervention",
}
# Conclusions that have a different name in the concept tree.
CONCEPT_ALIASES = {
    HIGH_RISK: "HighRisk",
    MODERATE_RISK: "ModerateRisk",
    LOW_RISK: "LowRisk",
}

# Display labels for decisions and segments.
URGENT_DECISION = "Urgent academic intervention"
NORMAL_DECISION = "Normal academic monitoring"
AT_RISK_SEGMENT = "At-risk / needs academic support"
STABLE_SEGMENT = "Higher-performing / stable"
MIXED_SEGMENT = "Mixed-performance / monitor"

# Export names for inputs and final metrics, mapped to their source columns.
EXPORTED_ATTRIBUTES = {
    "GPA": "gpa_norm",
    "Attendance": "attendance_norm",
    "Workload": "workload_norm",
}
EXPORTED_METRICS = {
    "UrgentIntervention_CV": "urgent_cv",
    "NormalIntervention_CV": "normal_cv",
    "Maximum_Method": "maximum_method",
    "Union_Method": "union_method",
}
