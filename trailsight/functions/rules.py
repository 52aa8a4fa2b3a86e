"""Fixed rule vocabularies: name lists, patterns, weights and thresholds.

These values define the detection and labelling rules. They are data, turned into column
expressions by the operators, so batch and streaming jobs share one definition.
"""

from __future__ import annotations

# Substrings of the event name (case-insensitive) that mark read, write and high-risk calls.
READ_PATTERNS = ["Describe", "List", "Get"]
WRITE_PATTERNS = ["Create", "Delete", "Put", "Update", "Modify"]
HIGH_RISK_PATTERNS = ["AssumeRole", "RunInstances", "CreateUser", "AttachPolicy"]

# Exact event names of IAM role, policy, user and admin operations.
ROLE_OPERATIONS = ["CreateRole", "DeleteRole", "AttachRolePolicy", "DetachRolePolicy", "PutRolePolicy", "AssumeRole"]
POLICY_OPERATIONS = [
    "CreatePolicy", "AttachUserPolicy", "AttachGroupPolicy", "AttachRolePolicy",
    "PutUserPolicy", "PutGroupPolicy", "PutRolePolicy",
]
USER_OPERATIONS = ["CreateUser", "DeleteUser", "AddUserToGroup", "CreateAccessKey", "CreateLoginProfile"]
ADMIN_OPERATIONS = ["AttachUserPolicy", "AttachRolePolicy", "AttachGroupPolicy"]

# Case-sensitive request-text markers of administrator policies.
ADMIN_POLICY_MARKERS = ["AdministratorAccess", "PowerUserAccess", "IAMFullAccess", ":policy/Admin"]

# Client agent categories: lower-cased substring, category; the first match wins.
AGENT_CATEGORIES = [
    ("boto", "Boto_SDK"),
    ("aws-cli", "AWS_CLI"),
    ("terraform", "Terraform"),
    ("console", "AWS_Console"),
]
AUTOMATED_AGENTS = ["Boto_SDK", "AWS_CLI", "Terraform"]

# Event names whose finding category is privilege escalation.
ESCALATION_FINDING_NAMES = [
    "CreateRole", "DeleteRole", "AttachRolePolicy", "AttachUserPolicy", "AttachGroupPolicy",
    "PutRolePolicy", "PutUserPolicy", "PutGroupPolicy", "CreateUser", "CreateAccessKey",
    "CreateLoginProfile", "AddUserToGroup",
]
# Event names whose failure is a reconnaissance finding.
RECON_FINDING_NAMES = [
    "ListUsers", "ListRoles", "ListPolicies", "ListGroups", "GetAccountSummary", "GetUser",
    "GetRole", "GetPolicy", "ListAttachedUserPolicies", "ListAttachedRolePolicies",
]
FINDING_CATEGORIES = [
    "privilege_escalation", "reconnaissance", "lateral_movement", "data_exfiltration", "suspicious_access",
]

# Default detector configuration.
DEFAULT_SOURCES = ["iam.amazonaws.com", "sts.amazonaws.com", "ec2.amazonaws.com"]
DEFAULT_LOOKBACK_DAYS = 7.0
DEFAULT_FETCH_CAP = 1000
DETECTOR_THRESHOLD = 0.88
DECISION_THRESHOLD = 0.8
INVESTIGATION_THRESHOLD = 0.9

# Context signal names, in their fixed listing order.
TRUST_SIGNALS = ["MFA authenticated", "CloudShell/Console source"]
TRUST_BONUSES = ["Primarily business hours activity", "High MFA usage"]
RISK_SIGNALS = ["Very off-hours activity", "Access denied attempts", "No MFA authentication", "External IP source"]
# Address prefixes the context rules treat as internal.
INTERNAL_PREFIXES = ["10.", "172.", "192.168.", "127."]

# Rule-verdict classes by predicted class index.
VERDICT_CLASSES = ["Normal", "Privilege_Escalation", "Lateral_Movement", "Data_Exfiltration", "Reconnaissance"]

# Security labels in alphabetical class-code order; Automated_Attack sorts first when present.
SECURITY_LABELS = ["Normal", "Privilege_Escalation", "Reconnaissance", "Resource_Abuse", "Suspicious"]

# Risk weight of each predicted class; any other class weighs 0.5.
CLASS_RISK_WEIGHTS = {
    "Normal": 0.0,
    "Suspicious": 0.3,
    "Reconnaissance": 0.6,
    "Resource_Abuse": 0.7,
    "Automated_Attack": 0.8,
    "Privilege_Escalation": 0.9,
}
OTHER_CLASS_WEIGHT = 0.5

# Candidate decision thresholds 0.50, 0.52, ..., 0.98 and the false-positive target.
THRESHOLD_GRID = [round(0.50 + 0.02 * i, 2) for i in range(25)]
TARGET_FPR = 0.01
DEFAULT_BUNDLE_THRESHOLD = 0.88

SEQUENCE_LENGTH = 20
N_FEATURES = 20
# Values that a model-detector row says of an event; the rest of its features are zero.
MODEL_VALUES = 6
ROLLING_ROWS = 10
RULE_MATRIX_ROWS = 50
PAD_VALUE = 0.5
