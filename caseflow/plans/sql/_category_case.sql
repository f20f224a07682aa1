CASE
  WHEN regexp_matches(label, 'pregnan|prenatal|amniotic|fetal|uterine fundal|childbirth')
       OR contains(label, 'pregnancy & fetal care') THEN 'pregnancy & fetal care'
  WHEN regexp_matches(label, 'depression|patient health questionnaire|phq|anxiety|mental health|cognitive and behavioral therapy')
       OR contains(label, 'mental/behavioral health') THEN 'mental/behavioral health'
  WHEN regexp_matches(label, 'substance use|drug abuse|alcohol use disorders identification test|audit-c|audit c|auditc')
       OR contains(label, 'substance/abuse screening') THEN 'substance/abuse screening'
  WHEN regexp_matches(label, 'renal dialysis|hemodialysis|haemodialysis')
       OR contains(label, 'renal/dialysis') THEN 'renal/dialysis'
  WHEN regexp_matches(label, 'chemotherapy|radiation therapy|teleradiotherapy')
       OR contains(label, 'oncology therapy') THEN 'oncology therapy'
  WHEN regexp_matches(label, 'electrical cardioversion|electrocardiographic|ecg|echocardiography')
       OR contains(label, 'cardiology procedures/tests') THEN 'cardiology procedures/tests'
  WHEN regexp_matches(label, '\bx-ray\b|radiograph|mammography|bone density scan|computed tomography|magnetic resonance|ultrasound')
       OR contains(label, 'imaging tests') THEN 'imaging tests'
  WHEN regexp_matches(label, 'hemoglobin|hematocrit|platelet count|cytopathology|smear|chlamydia|gonorrhea|syphilis|hepatitis|human immunodeficiency virus|\bhiv\b')
       OR contains(label, 'lab tests / std panel') THEN 'lab tests / std panel'
  ELSE label
END
